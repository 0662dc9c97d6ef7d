"""CSV, database and release storage. The hostile text and credentials are made up for the tests."""

import itertools
from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest
from tallystar.sources import filesystem, workspace
from tallystar.sources.releases import Store
from tallystar.sources.warehouse import DIM_PARTNER, FACT
from tests.support import facts, feed, partners, table, collect_tuples

EDGE_CASE_CHARS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    " ",
    "\t",
    "a",
    "#",
    "'",
    "😀",
    "\ufeff",
    "\x00",
    "\u2028",
]
EDGE_CASE_STRINGS = [
    None,
    "null",
    "\\N",
    "x" * 100_000,
    *(
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(EDGE_CASE_CHARS, repeat=length)
    ),
]


def test_draft_is_not_visible_until_published(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    draft = store.draft("one")
    previous_release = store.current()
    draft.replace(DIM_PARTNER, partners(spark, "a"))
    draft.append(DIM_PARTNER, partners(spark, "b"))
    assert store.read(DIM_PARTNER).isEmpty()
    draft.publish()
    assert Store(spark, str(tmp_path)).read(DIM_PARTNER).count() == 2
    assert previous_release.read(DIM_PARTNER).isEmpty()
    assert store.draft("one").is_repeat and not store.draft("two").is_repeat


def test_second_concurrent_draft_fails_to_publish(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    first = store.draft("first")
    second = store.draft("second")
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()


def test_run_id_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="run id"):
        Store(spark, str(tmp_path)).draft("../elsewhere")


def test_rewrite_affects_only_target_partitions_and_drops_empty_ones(spark, tmp_path):
    draft = Store(spark, str(tmp_path)).draft("one")
    draft.replace(
        FACT, facts(spark, {"click_date": "2025-01-05"}, {"click_date": "2025-02-05"})
    )
    january_dir, february_dir = draft.folders[FACT.name]
    draft.rewrite(FACT, {"2025-01-01"}, lambda df: df.filter("fact_id != 1"))
    assert draft.folders[FACT.name] == [february_dir]
    assert collect_tuples(draft.read(FACT), "click_date") == [(date(2025, 2, 5),)]
    draft.publish()
    unused_dirs = draft.store.unused_folders()
    assert any(path.endswith(january_dir) for path in unused_dirs)
    assert not any(
        f"{draft.store.root}/{FACT.name}/{february_dir}".startswith(path)
        for path in unused_dirs
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_fact_files_are_partitioned_by_month_and_clustered_by_partner(spark, tmp_path):
    click_dates = ("2025-01-09", "2025-02-09")
    rows = [
        {"partner_id": f"P{n % 97:02}", "click_date": click_dates[n % 2]}
        for n in range(800)
    ]
    draft = Store(spark, str(tmp_path)).draft("one")
    draft.replace(replace(FACT, cluster_by=("partner_id",)), facts(spark, *rows))
    partner_ids_by_file = {}
    for path, click_date, partner_id in collect_tuples(
        draft.read(FACT).select("_metadata.file_path", "click_date", "partner_id")
    ):
        assert f"click_month={click_date.replace(day=1)}" in path
        partner_ids_by_file.setdefault(path, []).append(partner_id)
    assert all(
        ids == sorted(ids) and len(set(ids)) < 40
        for ids in partner_ids_by_file.values()
    )


def test_materialize_writes_to_shared_folder(spark):
    (path,) = workspace.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert workspace.get_shared_folder(spark).removeprefix("file:") in path


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with workspace.scratch(spark) as save:
        (path,) = save(spark.range(0, 3, 1, 1)).inputFiles()
        assert filesystem.exists(spark, path)
    assert not filesystem.exists(spark, path)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
