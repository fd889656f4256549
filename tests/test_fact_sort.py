from pyspark.sql.functions import lit

from branchtally.jobs.layout import store_fact
from branchtally.sources.store import Transaction
from tests.tables import collect_sorted_rows


def test_hashed_keys_are_sorted_as_bytes_and_all_keys_are_stored_unchanged(
    spark, store, monkeypatch
):
    def replace_spy(txn, name, df, *layout_args, original_replace=Transaction.replace):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_replace(txn, name, df, *layout_args)

    hashed_keys = [hex_byte * 16 for hex_byte in ("ff", "00", "9a", "7f", "80", "a9")]
    keys_df = spark.createDataFrame(
        enumerate([*hashed_keys, None, "", "abc", "AB", "no hex"]),
        ["claim_id", "customer_key"],
    )
    claims_df = keys_df.withColumns(
        {"filed_date_key": lit(20260410), "policy_id": lit(1)}
    )
    plans = []
    monkeypatch.setattr(Transaction, "replace", replace_spy)
    with store.transaction() as txn:
        stored_df = store_fact(txn, "fact_claim", claims_df)
    assert collect_sorted_rows(stored_df, *claims_df.columns) == collect_sorted_rows(
        claims_df
    )
    assert [
        row.customer_key
        for row in stored_df.collect()
        if row.customer_key in hashed_keys
    ] == sorted(hashed_keys)
    assert (
        "_customer_key_bytes"
        in plans[0].split("Exchange rangepartitioning")[1].splitlines()[0]
    )
