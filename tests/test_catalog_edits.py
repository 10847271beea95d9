"""Test applying change sets to the stored catalog. All names are synthetic."""

import pytest

from springshed.cli import main
from springshed.errors import PublishError
from springshed.plans.lineage import catalog
from springshed.plans.lineage.edits import (
    ENTRY_EDIT_SCHEMA,
    LINK_EDIT_SCHEMA,
    edit_catalog,
)
from springshed.sources.schemas import SCHEMAS
from springshed.sources.store import Release, Store
from tests.support import make_df, to_sorted_tuples

ENTRIES_SCHEMA = """catalog_id bigint, tier string, column_name string, description string,
             owner_name string, table_name string, comments string"""


def make_catalog_store(spark, target: str, entries: list, links: list = ()) -> Store:
    store = Store(spark, target)
    links = make_df(spark, LINK_EDIT_SCHEMA.removeprefix("action string,"), links)
    catalog.publish_catalog(
        store, make_df(spark, ENTRIES_SCHEMA, entries), {"links": links}, based_on=None
    )
    return store


def names(store: Store, *extra_columns: str) -> list[tuple]:
    entries_df = catalog.read_entries(store.require(catalog.CATALOG_DATASET))
    return to_sorted_tuples(
        entries_df.select("catalog_id", "column_name", *extra_columns)
    )


def make_edit(
    action: str, entry_id: int | None, name: str | None = None, **extra_fields
) -> dict:
    return {"action": action, "entry_id": entry_id, "column_name": name, **extra_fields}


def test_key_constraints_are_validated_against_final_state(spark, target):
    legacy_entries = [
        (catalog_id, "legacy", name, "text")
        for catalog_id, name in enumerate("ABCDEFGHIJ", 1)
    ]
    store = make_catalog_store(
        spark,
        target,
        [*legacy_entries, (11, "hosted", "A")],
        [(5, 11), (8, 11), (1, 11, "x")],
    )
    entry_edits = [
        (make_edit("rename", 1, "b"), "renamed", None),
        (make_edit("rename", 2, "a", catalog_id=2), "renamed", None),
        (make_edit("reword", 2, "ignored", description="new"), "reworded", None),
        (make_edit("rename", 2, "Z"), "rename refused", "repeated"),
        (make_edit("delete", 5), "delete refused", "still linked"),
        (make_edit("rename", 4, "E"), "rename refused", "name taken"),
        (make_edit("rename", 3, "D"), "rename refused", "name taken"),
        (make_edit("add", -3, "C", tier="legacy"), "add refused", "name taken"),
        (make_edit("rename", 6, "f"), "unchanged", None),
        (make_edit("delete", 8), "deleted", None),
        (make_edit("rename", 8, "Y"), "rename refused", "entry deleted"),
        (make_edit("rename", 7, "H"), "renamed", None),
        (make_edit("add", -1, "g", tier="legacy"), "added", None),
        (make_edit("rename", 9, "G"), "rename refused", "name taken"),
        (make_edit("add", None, "G", tier="derived"), "added", None),
        (make_edit("rename", 10, "ß" * 16), "rename refused", "too long"),
        (
            make_edit("rename", 10, "X", catalog_id=99),
            "rename refused",
            "changes catalog_id",
        ),
        (make_edit("rename", 10, "X", tier="hosted"), "rename refused", "bad tier"),
        (
            make_edit("add", None, "X", tier="legacy", catalog_id=99),
            "add refused",
            "sets catalog_id",
        ),
        (make_edit("add", None, "X"), "add refused", "bad tier"),
        (make_edit("delete", 99), "delete refused", "unknown entry"),
        (make_edit("merge", 10), "merge refused", "unknown action"),
    ]
    link_edits = [
        (("remove", 8, 11), None),
        (("add", -1, 11, "fresh"), None),
        (("add", -1, 11), "repeated"),
        (("add", 1, 11), "exists already"),
        (("add", 8, 11), "missing end"),
        (("add", -3, 11), "missing end"),
        (("add", 2, None), "missing end"),
        (("remove", 2, 11), "unknown link"),
        ((None, 2, 11), "unknown action"),
    ]
    outcomes_df = edit_catalog(
        store,
        make_df(spark, ENTRY_EDIT_SCHEMA, [row for row, _, _ in entry_edits]),
        make_df(spark, LINK_EDIT_SCHEMA, [row for row, _ in link_edits]),
    )
    assert [(row.outcome, row.reason) for row in sorted(outcomes_df.collect())] == [
        case[1:] for case in entry_edits
    ]
    assert names(store) == list(
        zip([1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12, 13], "BACDEFHIJAGG")
    )
    assert names(store, "description")[:2] == [(1, "B", "text"), (2, "A", "new")]
    for table, cases in (
        ("refused_entry_edits", entry_edits),
        ("refused_link_edits", link_edits),
    ):
        rejected_rows = sorted(store.read(catalog.CATALOG_DATASET, table).collect())
        assert [row.reason for row in rejected_rows] == [
            case[-1] for case in cases if case[-1]
        ]
    view_df = spark.table("catalog_legacy_hosted_mapping").select(
        "from_column", "mapping_comments"
    )
    assert to_sorted_tuples(view_df) == [("B", "x"), ("E", None), ("G", "fresh")]


def test_deleted_entry_id_is_never_reused(spark, tmp_path, target):
    store = make_catalog_store(spark, target, [(1, "legacy", "A"), (2, "legacy", "B")])
    (tmp_path / "edits.csv").write_text("action,entry_id\ndelete,2\n")
    assert (
        main(
            [
                "apply_catalog_edits",
                target,
                "--entry-edits",
                str(tmp_path / "edits.csv"),
            ]
        )
        == 0
    )
    entries_df = make_df(
        spark, SCHEMAS["catalog_columns"], [(7, "legacy", None, None, "b")]
    )
    catalog.load_catalog(
        store, entries_df, make_df(spark, SCHEMAS["catalog_links"], [])
    )
    assert names(store) == [(1, "A"), (3, "B")]
    assert (
        catalog.read_deleted_entries(store.require(catalog.CATALOG_DATASET))
        .first()
        .catalog_id
        == 2
    )


def test_catalog_publish_is_atomic_and_rejects_stale_writes(spark, target, monkeypatch):
    store = make_catalog_store(spark, target, [(1, "legacy", "A")])
    original_write = Release.write
    with pytest.raises(PublishError, match="meantime"):
        make_catalog_store(spark, target, [(1, "legacy", "B")])

    def failing_write(release: Release, table: str, rows):
        if table == "links":
            raise OSError("disk full")
        return original_write(release, table, rows)

    monkeypatch.setattr(Release, "write", failing_write)
    with pytest.raises(OSError):
        edit_catalog(
            store, make_df(spark, ENTRY_EDIT_SCHEMA, [make_edit("rename", 1, "B")])
        )
    assert names(store) == [(1, "A")]


def test_rename_rejection_cascades_through_long_chain_but_not_cycle(
    spark, target, many_partitions
):
    store = make_catalog_store(
        spark, target, [(n, "legacy", f"C{n}") for n in range(6000)]
    )
    renames = [("rename", n, f"c{(n + 2) % 6000}") for n in range(1, 6000)]
    edit_catalog(
        store,
        make_df(spark, "action string, entry_id int, column_name string", renames),
    )
    assert names(store) == [
        (n, f"C{(n + 2) % 6000 if n % 2 else n}") for n in range(6000)
    ]
