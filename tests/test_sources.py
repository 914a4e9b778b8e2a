"""Tests for text I/O, synthetic vectors, storage utilities and versioned tables."""

import gzip
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from kernelframe import storage
from kernelframe.operators import indexing
from kernelframe.queries import inputs
from kernelframe.sources import text
from kernelframe.sources.synthetic import generate_gaussian_rows
from kernelframe.sources.versions import KeyedTable, VersionedTable
from tests.support import collect_columns, configured, make_vectors_df


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 300)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "max_segments", [1000, 2], ids=["few blocks", "too many blocks to broadcast"]
)
def test_lines_are_numbered_across_files_and_splits(
    spark, tmp_path, monkeypatch, tiny_splits, max_segments
):
    monkeypatch.setattr(indexing, "MAX_BROADCAST_SEGMENTS", max_segments)
    (tmp_path / "Z 1+%.txt").write_text("\n".join(map(str, range(5))))
    (tmp_path / "a.txt").write_bytes(
        "".join(f"{line}\r\n" for line in range(5, 400)).encode()
    )
    (tmp_path / "b.txt").write_text("")
    (tmp_path / "c.txt.gz").write_bytes(
        gzip.compress("\n".join(map(str, range(400, 450))).encode())
    )
    result = collect_columns(text.read_labels(spark, str(tmp_path)), "id")
    assert result["id"].tolist() == result["label"].tolist() == list(range(450))
    assert result["file_name"][[0, 5, 400]].tolist() == [
        "Z 1+%.txt",
        "a.txt",
        "c.txt.gz",
    ]


def test_invalid_lines_are_quarantined_with_original_ids(spark, tmp_path):
    # Synthetic input lines, most of them intentionally malformed.
    valid = {"1,2": [1, 2], " +1. ,\t.5e1,,": [1, 5], "-0,007": [0, 7]}
    invalid = [
        "",
        "x,y",
        "1",
        "1,,2",
        "1,2,3",
        "1,2, ",
        "NaN,1",
        "1e999,1",
        "1f,2",
        "\u22121,2",
        "1,2\u0085",
    ]
    (tmp_path / "points.csv").write_text(
        "\n".join([*invalid, *valid]), encoding="utf-8"
    )
    lines_df = text.read_vectors(spark, str(tmp_path / "points.csv"))
    accepted_df, quarantined_df = text.save_lines(lines_df, str(tmp_path / "saved"))
    assert sorted(accepted_df.select("id", "vec").collect()) == list(
        enumerate(valid.values(), start=len(invalid))
    )
    assert sorted(quarantined_df.select("id", "line_text").collect()) == list(
        enumerate(invalid)
    )
    assert (
        spark.read.parquet(str(tmp_path / "saved/status=quarantined")).first().file_name
        == "points.csv"
    )


def test_reads_high_dimensional_vectors(spark, tmp_path):
    (tmp_path / "wide").write_text(";".join(map(str, range(20_000))))
    assert text.read_vectors(spark, str(tmp_path), 20_000, "[,;]").first().vec == list(
        range(20_000)
    )


def test_text_round_trip_is_bit_exact(spark, tmp_path):
    x = np.random.default_rng(0).integers(-(2**63), 2**63, (300, 3)).view(np.float64)
    x = np.vstack(
        [x[np.isfinite(x).all(axis=1)], [-0.0, 5e-324, 1.7976931348623157e308]]
    )
    labels = np.arange(len(x), dtype=np.int32) - 7
    points_df = make_vectors_df(
        spark, x, np.arange(len(x)) * 10**15, label=labels
    ).repartition(4)
    text.write_aligned_text(
        points_df, str(tmp_path / "points"), str(tmp_path / "labels"), "TAB"
    )
    reloaded_df = text.read_vectors(spark, str(tmp_path / "points"), 3, "TAB")
    assert collect_columns(reloaded_df, "id")["vec"].tobytes() == x.tobytes()
    assert (
        collect_columns(text.read_labels(spark, str(tmp_path / "labels")), "id")[
            "label"
        ]
        == labels
    ).all()


def test_gaussian_rows_are_normal_independent_and_reproducible(spark):
    n_rows = 20_000
    x = (
        collect_columns(generate_gaussian_rows(spark, n_rows, 5, scale=1000), "id")[
            "vec"
        ]
        / 1000
    )
    tolerance = 4 / np.sqrt(x.size)
    assert (
        abs(x.mean()) < tolerance
        and abs(x.std() - 1) < tolerance
        and abs((abs(x) < 1).mean() - 0.6827) < tolerance / 2
    )
    assert np.abs(
        np.corrcoef(np.hstack([x[1:], x[:-1]]).T) - np.eye(10)
    ).max() < 4 / np.sqrt(n_rows)
    assert (
        collect_columns(generate_gaussian_rows(spark, 50, 5, scale=1000), "id")["vec"]
        / 1000
        == x[:50]
    ).all()
    assert not np.isin(
        collect_columns(generate_gaussian_rows(spark, 50, 5, 1000, seed=1), "id")["vec"]
        / 1000,
        x,
    ).any()


def test_generates_one_gaussian_vector_per_stored_point(spark, tables):
    n_points = len(tables.rows("points"))
    result = collect_columns(inputs.gaussian_vectors(spark, tables.folder), "id", "pos")
    assert (result["id"] == np.repeat(np.arange(n_points), 11)).all()
    assert len(set(result["value"])) == 11 * n_points
    assert result["value"].std() == pytest.approx(
        1000, abs=4000 / np.sqrt(11 * n_points)
    )


def test_new_output_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in storage.new_output_path(
        spark, "trial"
    )


def test_non_local_master_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_unpersists_only_library_managed_caches(spark):
    user_cached_df = spark.range(77).cache()
    with storage.cached(spark.range(77)), storage.cached(
        spark.range(78)
    ) as library_cached_df:
        assert library_cached_df.storageLevel.useMemory
    assert (
        user_cached_df.storageLevel.useMemory
        and not library_cached_df.storageLevel.useMemory
    )
    assert spark.conf.get(storage.CACHE_BATCH_SETTING, None) is None
    user_cached_df.unpersist()


def test_save_table_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(AnalysisException):
        storage.save_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "kept"


def test_uncommitted_version_is_not_visible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    assert table.latest().collect() == []
    table.publish(9, spark.range(1))
    table.publish(10, spark.range(2))
    table.publish(10, spark.range(2))
    with pytest.raises(KeyboardInterrupt), table.publishing(11) as version_dir:
        spark.range(5).write.parquet(version_dir)
        raise KeyboardInterrupt
    reopened = VersionedTable(spark, str(tmp_path))
    assert (
        reopened.latest().count(),
        reopened.latest(before=10).count(),
        reopened.history().count(),
    ) == (2, 1, 3)
    reopened.publish(11, spark.range(4))
    assert table.latest().count() == 4


def test_keyed_table_keeps_latest_row_per_key_after_compaction(spark, tmp_path):
    schema = "id BIGINT, at INT, note STRING"
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], ["at"], compact_every=2)
    table.load(
        spark.createDataFrame([(1, None, "first"), (2, None, "untouched")], schema)
    )
    batches = [
        [(1, 5, "newest"), (1, 2, "older")],
        [(3, 1, "added")],
        [(1, 4, "late"), (3, 2, "changed")],
    ]
    for batch_no, batch in enumerate(batches, start=1):
        table.merge(batch_no, spark.createDataFrame(batch, schema))
    files_before_replay = sorted(tmp_path.rglob("*"))
    table.merge(3, spark.createDataFrame(batches[2], schema))
    with pytest.raises(ValueError, match="other changes"):
        table.merge(3, spark.createDataFrame(batches[1], schema))
    assert sorted(tmp_path.rglob("*")) == files_before_replay
    assert len(VersionedTable(spark, str(tmp_path / "full")).paths()) == 2
    assert sorted(table.read().collect()) == [
        (1, 5, "newest"),
        (2, None, "untouched"),
        (3, 2, "changed"),
    ]
    assert sorted(table.lookup(spark.range(2, 9), before=3).collect()) == [
        (2, None, "untouched"),
        (3, 1, "added"),
    ]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    table = KeyedTable(
        spark, str(tmp_path), "id BIGINT, at INT", ["id"], ["at"], compact_every=2
    )
    table.load(spark.range(100).selectExpr("id", "0 AS at"))
    for batch_no in (1, 2, 3):
        table.merge(
            batch_no,
            spark.range(batch_no, batch_no + 2).selectExpr("id", f"{batch_no} AS at"),
        )
    assert len(VersionedTable(spark, str(tmp_path / "full")).paths()) == 1
    assert (
        collect_columns(table.read(), "id")["at"].tolist() == [0, 1, 2, 3, 3] + [0] * 95
    )
    monkeypatch.setattr("kernelframe.sources.versions.MAX_BROADCAST_KEYS", 1)
    assert (
        collect_columns(table.read(), "id")["at"].tolist() == [0, 1, 2, 3, 3] + [0] * 95
    )


def test_line_numbering_fails_if_splits_change_between_reads(spark, tmp_path):
    (tmp_path / "labels.txt").write_text("7\n" * 200)
    lines_df = text.read_labels(spark, str(tmp_path))
    with configured(spark, "spark.sql.files.maxPartitionBytes", 64), pytest.raises(
        Exception, match="two reads"
    ):
        lines_df.collect()
