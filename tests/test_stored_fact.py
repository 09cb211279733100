"""Lookups that skip row groups, and a fact whose copies need no shuffle."""

from pyspark.sql import functions as F

from tariffa.plans import stored_fact
from tariffa.plans.warehouse import Warehouse


def _rows_read(df):
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_lookups_equal_a_search_of_the_whole_fact(spark, data_root, scratch):
    for level in ("sf0.01", "odd"):
        d, store = f"{data_root}/{level}", f"{scratch}/{level}"
        fact = Warehouse(spark, d).fact()
        found = stored_fact.find_declarations(spark, d, store_dir=store)
        uploads = stored_fact.loading.typed_fact_upload_rows(spark.read.parquet(f"{d}/csv_uploads.parquet"))
        expected = fact.join(uploads.select("declaration_no").distinct(), "declaration_no", "left_semi").select(found.columns)
        assert found.columns == fact.columns
        assert sorted(found.collect(), key=repr) == sorted(expected.collect(), key=repr)
        some = [r[0] for r in fact.select("declaration_no").dropna().limit(3).collect()]
        few = stored_fact.find_declarations(spark, d, [*some, some[0], None, "nowhere"], store)
        assert few.count() == fact.filter(F.col("declaration_no").isin(some)).count() >= 3
        assert stored_fact.find_declarations(spark, d, [], store).count() == 0


def test_a_lookup_reads_few_rows(spark, sf, scratch):
    fact = Warehouse(spark, sf).fact()
    stored_fact.store_by_number(fact, f"{scratch}/fact", **{"parquet.block.size": "4096", "parquet.page.size": "1024"})
    stored = spark.read.parquet(f"{scratch}/fact")
    number = fact.select("declaration_no").dropna().first()[0]
    one = stored_fact.look_up(stored, spark.createDataFrame([(number,)], "declaration_no string"))
    absent = stored_fact.look_up(stored, spark.createDataFrame([(number + "?",)], "declaration_no string"))
    assert 1 <= _rows_read(one) < stored.count() / 50
    assert _rows_read(absent) < stored.count() / 50


def test_a_fact_stored_by_id_is_not_shuffled(spark, sf, scratch):
    once = stored_fact.bucketed_fact(spark, sf, scratch)
    assert once.count() == Warehouse(spark, sf).fact().count()
    assert "Exchange" not in once._jdf.queryExecution().executedPlan().toString()
    received = spark.read.parquet(f"{sf}/declarations.parquet")
    early = stored_fact.store_by_id(received.filter("declaration_id % 5 > 0"), f"{scratch}/early")
    new = stored_fact.new_arrivals(early, received)
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 2 and "Bucketed: true" in plan
    assert new.select("declaration_id").distinct().count() == new.count() == received.filter(
        "declaration_id % 5 = 0").select("declaration_id").distinct().count()
