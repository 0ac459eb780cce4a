"""Bucketed tables are joined without being shuffled."""

from pyspark.sql import functions as F

from deskmill.plans.surveys.contacts import (
    compact_survey_contacts,
    append_landed_contacts,
)
from deskmill.plans.surveys.quality import with_interaction
from deskmill.tables.warehouse import Warehouse
from tests.support.frames import create_df, rows
from tests.support.plans import collect_plan_metric


def test_bucketed_contacts_are_not_shuffled_and_small_batches_prune_buckets(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "Ana's warehouse"))
    answered_columns = {
        "feed": F.lit("ATENDIDA"),
        "conn_id": F.hex(F.col("line_no") % 3000),
        "business_result": F.lit("ok"),
    }
    traffic_df = spark.range(6000).toDF("line_no").withColumns(answered_columns)
    append_landed_contacts(traffic_df.where("line_no < 2000"), warehouse, buckets=16)
    contacts = append_landed_contacts(traffic_df, warehouse, buckets=5)
    assert (contacts.buckets, len(contacts.table.read().inputFiles())) == (16, 32)

    answers_df = create_df("conn_id string", ("a",), ("a",), ("FFFF",), (None,))
    with contacts.rows_of(
        answers_df.select(F.upper("conn_id").alias("connection"))
    ) as lookup_df:
        joined_df = with_interaction(answers_df, lookup_df)
        assert rows(joined_df, "conn_id", "contact_line_no") == [
            ("FFFF", None),
            ("a", 10),
            ("a", 10),
            (None, None),
        ]
        assert (
            collect_plan_metric(joined_df, "numFiles") == [4]
            and max(collect_plan_metric(joined_df, "shuffleRecordsWritten")) <= 4
        )
    with contacts.rows_of(
        traffic_df.where("line_no < 200").select(F.col("conn_id").alias("connection"))
    ) as lookup_df:
        assert (
            collect_plan_metric(lookup_df, "numFiles") == [32]
            and max(collect_plan_metric(lookup_df, "shuffleRecordsWritten")) == 200
        )
    assert (
        spark.catalog.listTables(pattern="deskmill_*") == []
        and contacts.table.read().count() == 5000
    )

    assert compact_survey_contacts(warehouse) == {"connections": 3000}
    with append_landed_contacts(traffic_df, warehouse).rows_of(
        create_df("connection string", ("A",))
    ) as lookup_df:
        assert (
            rows(lookup_df, "line_no"),
            collect_plan_metric(lookup_df, "numFiles"),
        ) == ([(10,)], [1])
