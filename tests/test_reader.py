"""Test that sources are read with their declared schemas."""

import json
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallyhouse.marts.customers import user_session_summary
from tallyhouse.sources.reader import (
    MissingColumnsError,
    conform_to_schema,
    read_source,
)
from tallyhouse.sources.schemas import FEEDBACK_CHANGES, SESSION_CHANGES, SESSIONS
from tallyhouse.sources.settings import Settings, SourceSettings, source_name
from tallyhouse.streaming.sessions import stream_active_sessions
from tests.support import make_arrow_table, make_source_df, collect_sorted_rows


def test_missing_column_raises(spark, tmp_path):
    incomplete_table = make_arrow_table(SESSIONS, []).drop_columns(["user_id"])
    pq.write_table(incomplete_table, tmp_path / source_name(SESSIONS))
    with pytest.raises(MissingColumnsError, match="user_id"):
        read_source(spark, tmp_path, SESSIONS)


@pytest.mark.parametrize("short", [0, 1, 2])
def test_column_missing_from_any_file_raises(spark, tmp_path, short):
    table_dir = tmp_path / "raw 100%" / source_name(SESSIONS)
    table_dir.mkdir(parents=True)
    for index in range(3):
        table = make_arrow_table(SESSIONS, [{"_id": str(index), "_deleted": True}])
        pq.write_table(
            table.drop_columns(["_deleted"] * (index == short)), table_dir / f"{index}"
        )
    with pytest.raises(MissingColumnsError, match=f"lacks _deleted in .*/{short}$"):
        read_source(spark, table_dir.parent, SESSIONS)
    table_name = f"short_{short}"
    spark.sql(
        f"CREATE TABLE {table_name} ({SESSIONS.ddl(True)}) USING parquet LOCATION '{table_dir}'"
    )
    settings = Settings(
        sources={SESSIONS.name: SourceSettings(f"catalog:{table_name}")}
    )
    with pytest.raises(MissingColumnsError, match="lacks _deleted"):
        read_source(spark, settings, SESSIONS)


def test_reads_partition_columns_from_directory_names(spark, tmp_path):
    df = make_source_df(
        spark, SESSIONS, {"_id": "a", "user_id": "u"}, {"_id": "b", "user_id": "v"}
    )
    df.write.parquet(str(tmp_path / source_name(SESSIONS)), partitionBy=["user_id"])
    assert collect_sorted_rows(read_source(spark, tmp_path, SESSIONS), "user_id") == [
        ("u",),
        ("v",),
    ]
    files = [str(path) for path in tmp_path.glob("*/user_id=v/*.parquet")]
    assert collect_sorted_rows(
        read_source(spark, tmp_path, SESSIONS, files=files), "user_id"
    ) == [("v",)]


def test_settings_configure_location_and_sync_columns_per_source(spark, tmp_path):
    sessions_df = make_source_df(
        spark, SESSIONS, *({"_id": session_id, "user_id": "u"} for session_id in "abc")
    )
    sessions_df.withColumnRenamed("_synced", "loaded").write.parquet(
        f"{tmp_path}/export"
    )
    changes_df = make_source_df(
        spark, SESSION_CHANGES, {"_seq": 1, "_id": "a", "_deleted": True}
    )
    changes_df.withColumnRenamed("_deleted", "gone").coalesce(1).write.saveAsTable(
        "sign_outs"
    )
    sources = {
        SESSIONS.name: {"location": f"{tmp_path}/export", "loaded_at_column": "loaded"},
        SESSION_CHANGES.name: {
            "location": "catalog:sign_outs",
            "deleted_column": "gone",
        },
    }
    (tmp_path / "settings.json").write_text(json.dumps({"sources": sources}))
    active_df = stream_active_sessions(spark, f"{tmp_path}/settings.json")
    assert collect_sorted_rows(active_df, "user_id", "active_session_count") == [
        ("u", 2)
    ]
    unmapped_settings = Settings(
        sources={SESSIONS.name: SourceSettings(f"{tmp_path}/export")}
    )
    with pytest.raises(MissingColumnsError, match="_synced"):
        read_source(spark, unmapped_settings, SESSIONS)
    with pytest.raises(ValueError, match="no location"):
        read_source(spark, unmapped_settings, SESSION_CHANGES)


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_source(spark, tmp_path, SESSIONS)
    (tmp_path / source_name(SESSIONS)).mkdir()
    assert read_source(spark, tmp_path, SESSIONS).isEmpty()


def test_undeclared_and_secret_columns_are_excluded(spark, tmp_path):
    extended_table = make_arrow_table(SESSIONS, [{"_id": "s"}]).append_column(
        "device", [["phone"]]
    )
    pq.write_table(extended_table, tmp_path / source_name(SESSIONS))
    columns = read_source(spark, tmp_path, SESSIONS).columns
    assert columns == ["_id", "user_id", "_synced", "_deleted"]


def test_source_projection_retains_key_and_sync_columns():
    columns = list(FEEDBACK_CHANGES.only("rating").readable_columns())
    assert columns == ["_seq", "_row", "rating", "_synced", "_deleted", "_landed"]
    with pytest.raises(ValueError, match="stars"):
        FEEDBACK_CHANGES.only("stars")


def test_sources_can_be_catalog_tables(spark):
    spark.sql("CREATE DATABASE raw")
    make_source_df(spark, SESSIONS, {"_id": "s", "user_id": "u"}).write.saveAsTable(
        "raw.login_sessions"
    )
    summary_df = user_session_summary(spark, "catalog:raw")
    assert collect_sorted_rows(summary_df, "user_id", "active_session_count") == [
        ("u", 1)
    ]


def test_conforms_custom_sync_columns_and_timezone_aware_timestamps(strained_spark):
    loaded_at = datetime(2024, 3, 10, 2, 30)
    raw_df = strained_spark.createDataFrame(
        [("s", 7, None, loaded_at.replace(tzinfo=timezone.utc), False)],
        "_ID string, user_id int, jwt string, loaded timestamp, gone boolean",
    )
    conformed_df = conform_to_schema(
        raw_df, SESSIONS, SourceSettings(None, "loaded", "gone")
    )
    assert dict(conformed_df.dtypes) == SESSIONS.readable_columns()
    assert collect_sorted_rows(conformed_df) == [("s", "7", loaded_at, False)]
