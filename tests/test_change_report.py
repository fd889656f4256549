from branchtally.quality import differences


def test_diff_compares_row_hashes_that_distinguish_similar_values(spark, monkeypatch):
    def spy_join(old, new, keys, original_join=differences.old_and_new):
        column_counts.extend([len(old.columns), len(new.columns)])
        return original_join(old, new, keys)

    schema = "master_customer_id string, loaded_at long, name string, email string"
    column_counts = []
    unchanged_rows = [
        ("same", 1, "a", None),
        ("same", 2, None, None),
        (None, 1, "a", "b"),
    ]
    edits = [
        (("a", None), (None, "a")),
        (("ab", "c"), ("a", "bc")),
        (("", "a"), (None, "a")),
        (("a", ""), ("A", "")),
    ]
    old, new = (
        [
            *unchanged_rows,
            *(("edited", load, *edit[side]) for load, edit in enumerate(edits)),
        ]
        for side in (0, 1)
    )
    old, new = (
        spark.createDataFrame([*rows, (key, 1, "", "")], schema)
        for rows, key in ((old, "gone"), (new, "new"))
    )
    monkeypatch.setattr(differences, "old_and_new", spy_join)
    assert differences._diff_rows(old, new, "customer_360").collect() == [
        ("customer_360", 2, 4, 2, 2)
    ]
    assert column_counts == [3, 3]


def test_diff_ignores_type_widening(spark):
    old_df, new_df = (
        spark.createDataFrame([(1, 5)], f"claim_id long, claim_amount {dtype}")
        for dtype in ("int", "long")
    )
    assert differences._diff_rows(old_df, new_df, "fact_claim").collect() == [
        ("fact_claim", 0, 0, 0, 1)
    ]
