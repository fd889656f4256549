-- uses: customer_grid
SELECT
    customer_id, loaded_at,
    CASE WHEN earlier IS NULL THEN 'insert' WHEN present IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    if(change_type = 'update', concat_ws(
        ',',
        if(present.national_id IS DISTINCT FROM earlier.national_id, 'national_id', NULL),
        if(present.phone_number IS DISTINCT FROM earlier.phone_number, 'phone_number', NULL),
        if(present.full_name IS DISTINCT FROM earlier.full_name, 'full_name', NULL),
        if(present.email IS DISTINCT FROM earlier.email, 'email', NULL),
        if(present.primary_branch_id IS DISTINCT FROM earlier.primary_branch_id, 'primary_branch_id', NULL),
        if(present.created_at IS DISTINCT FROM earlier.created_at, 'created_at', NULL)
    ), NULL) AS changed_columns
FROM customer_grid
WHERE (present IS NOT NULL OR earlier IS NOT NULL) AND changed_columns IS DISTINCT FROM ''
