from branchtally.llm import corpus
from tests.tables import settings

LISTING_CACHE_SIZE_KEY = "spark.sql.hive.filesourcePartitionFileCacheSize"


def test_materialize_disables_file_listing_cache_unless_size_is_configured(
    spark, monkeypatch
):
    cache_sizes, original_stash = [], corpus.stash

    def record_cache_size_and_stash(df, label):
        cache_sizes.append(spark.conf.get(LISTING_CACHE_SIZE_KEY))
        return original_stash(df, label)

    monkeypatch.setattr(corpus, "stash", record_cache_size_and_stash)
    assert corpus.materialize(spark.range(3), "numbers").count() == 3
    assert spark.conf.get(LISTING_CACHE_SIZE_KEY, None) is None
    with settings(spark, {LISTING_CACHE_SIZE_KEY: "100000000"}):
        corpus.materialize(spark.range(3), "numbers")
        assert spark.conf.get(LISTING_CACHE_SIZE_KEY) == "100000000"
    assert cache_sizes == ["0", "100000000"]
