"""Incrementally apply late-arriving, corrected and voided lines without a full rebuild.

The change feed is merged into a :class:`LineStore`. Derived tables track the store version they
last processed and are refreshed from the baskets that changed since then. Both merging a feed and
refreshing a table are therefore idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.models import naive_bayes
from tillwise.operators.baskets import SUMMARY_COLUMNS, summarize_baskets
from tillwise.operators.ordering import get_latest_records
from tillwise.plans.holdout import Holdout
from tillwise.sizing import IdFilter
from tillwise.sources.stored import Table
from tillwise.sources.tables import LINE_COLUMNS
from tillwise.workspace import materialize


class LineStore:
    """A persisted copy of the receipt lines, updated from an at-least-once change feed.

    Each line keeps the ``feed_no`` that last changed it, and voided lines are kept as tombstones,
    so duplicate or stale messages are detected however late they arrive.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, key=["line_no"], lookups=["line_no", "basket_id"]
        )
        self._touched: dict[tuple[int, int], IdFilter] = {}

    @classmethod
    def starting_from(cls, lines: DataFrame, path: str) -> "LineStore":
        """Open the store at ``path``, initializing it with ``lines`` if it does not exist."""
        store = cls(lines.sparkSession, path)
        if not store.table.exists():
            initial_metadata = (
                "bigint(NULL) AS feed_no",
                "false AS voided",
                "0 AS merged_in",
            )
            store.table.replace(lines.selectExpr(*LINE_COLUMNS, *initial_metadata))
        return store

    def lines(
        self, version: int | None = None, only: IdFilter | None = None
    ) -> DataFrame:
        """Return non-voided lines with their last applied ``feed_no``, or null if never changed."""
        return (
            self.table.read(version, only)
            .filter("NOT voided")
            .select(*LINE_COLUMNS, "feed_no")
        )

    def messages(self, since_version: int = 0) -> DataFrame:
        """Return the latest applied message for each line changed after ``since_version``."""
        return self.table.read().filter(F.col("merged_in") > since_version)

    def merge(self, feed: DataFrame) -> None:
        """Upsert each line's latest message by ``feed_no``, skipping duplicate or stale ones."""
        updates = materialize(get_latest_records(feed, ["line_no"], "feed_no"))
        if self.table.version > 1:
            previously_merged = self.table.read(
                only=IdFilter(updates.select("line_no"))
            ).filter("merged_in > 0")
            applied = previously_merged.selectExpr(
                "line_no AS known_line", "feed_no AS known_feed"
            )
            is_stale = F.expr("line_no = known_line AND feed_no <= known_feed")
            updates = materialize(updates.join(applied, is_stale, "left_anti"))
        if not updates.isEmpty():
            merged_in = F.lit(self.table.version + 1).alias("merged_in")
            self.table.upsert(
                updates.select(*LINE_COLUMNS, "feed_no", "voided", merged_in)
            )

    def outcomes(self) -> DataFrame:
        """Return the net change to each line in the feed, relative to the first table version."""
        messages = materialize(self.messages())
        initial_lines = self.lines(1, IdFilter(messages.select("line_no")))
        joined = messages.join(
            initial_lines.selectExpr("line_no", "true AS existed"), "line_no", "left"
        )
        return joined.selectExpr(
            "line_no",
            "feed_no",
            """if(voided, if(existed, 'deleted', 'ignored'), if(existed, 'replaced', 'inserted'))
                AS outcome""",
            *(f"if(voided, NULL, {name}) AS {name}" for name in LINE_COLUMNS[1:]),
        )

    def touched_since(self, version: int) -> IdFilter:
        """Return a filter for baskets with lines inserted, updated or deleted after ``version``.

        A line that moves between baskets affects both of them.
        """
        if (version_range := (version, self.table.version)) not in self._touched:
            messages = materialize(self.messages(version))
            old_basket_ids = self.lines(
                version, IdFilter(messages.select("line_no"))
            ).select("basket_id")
            new_basket_ids = messages.filter("NOT voided").select("basket_id")
            self._touched[version_range] = IdFilter(
                old_basket_ids.union(new_basket_ids)
            )
        return self._touched[version_range]


def build_baskets(store: LineStore, path: str) -> Table:
    """Return the basket table at ``path``, building it from the store if it does not exist."""
    table = Table(store.table.spark, path, key=["basket_id"], lookups=["basket_id"])
    if not table.exists():
        table.replace(summarize_baskets(store.lines()), progress=store.table.version)
    return table


def refresh_baskets(store: LineStore, baskets: Table) -> None:
    """Recompute the affected baskets, then upsert or delete those that changed."""
    if baskets.progress < store.table.version:
        affected_ids = store.touched_since(baskets.progress)
        recomputed = summarize_baskets(store.lines(only=affected_ids))
        changes = materialize(
            _diff_baskets(baskets.read(only=affected_ids), recomputed)
        )
        upserts = changes.filter("new IS NOT NULL").select("basket_id", "new.*")
        baskets.upsert(
            upserts, changes.filter("new IS NULL"), progress=store.table.version
        )


def with_change_type(store: LineStore, baskets: Table) -> DataFrame:
    """Return the refreshed baskets with their ``change`` type since the first table version."""
    affected_ids = store.touched_since(1)
    changes = _diff_baskets(
        baskets.read(1, affected_ids), baskets.read(only=affected_ids)
    )
    change_types = changes.selectExpr(
        "basket_id", "if(old IS NULL, 'inserted', 'updated') AS change"
    )
    return (
        baskets.read()
        .join(change_types, "basket_id", "left")
        .fillna("unchanged", "change")
    )


def _diff_baskets(before: DataFrame, after: DataFrame) -> DataFrame:
    summary_struct = f"struct({', '.join(SUMMARY_COLUMNS)})"
    old = before.selectExpr("basket_id", f"{summary_struct} AS old")
    new = after.selectExpr("basket_id", f"{summary_struct} AS new")
    return old.join(new, "basket_id", "full").filter("old IS DISTINCT FROM new")


def build_bayes_model(store: LineStore, candidates: Sequence[str], path: str) -> Table:
    """Return the naive Bayes model at ``path``, training it on the store if it does not exist."""
    table = Table(store.table.spark, path)
    if not table.exists():
        model = naive_bayes.fit(Holdout.of(store.lines(), candidates).train)
        table.replace(model, progress=store.table.version)
    return table


def refresh_bayes_model(
    store: LineStore, candidates: Sequence[str], model: Table
) -> DataFrame:
    """Write a new model version if stale, replacing the counts contributed by affected baskets."""
    trained_version = model.progress
    latest_version = store.table.version
    if trained_version == latest_version:
        return model.read()
    affected_ids = store.touched_since(trained_version)
    removed = Holdout.of(store.lines(trained_version, affected_ids), candidates).train
    added = Holdout.of(store.lines(latest_version, affected_ids), candidates).train
    return model.replace(
        naive_bayes.update(model.read(), removed, added), progress=latest_version
    )
