"""How rows travel between Spark and Python functions."""

import pyarrow as pa

from retail_lake.llm.tables import hand_over_few_rows

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_texts_reach_python_by_the_thousand_at_most(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    before = spark.conf.get(SETTING, None)
    try:
        spark.conf.set(SETTING, 10_000)
        hand_over_few_rows(spark)
        assert [r.n for r in spark.range(0, 2500, 1, 1).mapInArrow(sizes, "n long").collect()] == [1000, 1000, 500]
        spark.conf.set(SETTING, 10)
        hand_over_few_rows(spark)
        assert spark.conf.get(SETTING) == "10"
    finally:
        spark.conf.unset(SETTING) if before is None else spark.conf.set(SETTING, before)
