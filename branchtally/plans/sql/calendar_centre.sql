SELECT max(loaded_at AT TIME ZONE 'UTC')::DATE AS run_date FROM lending_branches
