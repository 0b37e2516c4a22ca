"""Ticker renames: current tickers, rename chains and the ticker in use on a day.

Rename events are few next to prices, but chains may be of any length.  So chains
are followed by doubling: each round replaces a link by the link of where it
leads, which settles a chain of n renames in log n rounds.  What isn't settled
by then runs in a ring.  Only such tickers are walked step by step; a walker keeps
the tickers it has visited and stops before repeating one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.session import reliable_checkpoint

# Iterative walks keep each step in memory (recomputed from lineage if an executor
# is lost) and cut the lineage with a reliable checkpoint this often.
CHECKPOINT_EVERY = 4


def _materialize(df: DataFrame, iteration: int, held: list) -> DataFrame:
    if iteration > 0 and iteration % CHECKPOINT_EVERY == 0:
        return reliable_checkpoint(df)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    held.append(kept)
    return kept


def _settle(result: DataFrame, held: list) -> DataFrame:
    """Checkpoint a walk's (small) result, then release the steps kept in memory on the way."""
    settled = reliable_checkpoint(result)
    for df in held:
        df.unpersist()
    return settled


def distinct_events(renames: DataFrame) -> DataFrame:
    """Rename events with exact repeats counted once."""
    return renames.select("symbol", "old_symbol", "changed_on").dropDuplicates()


def _lookup(table: DataFrame, held: list) -> DataFrame:
    """A rename lookup computed once for the whole walk and released after it."""
    kept = table.persist(StorageLevel.MEMORY_AND_DISK)
    held.append(kept)
    return kept


def forward_links(renames: DataFrame) -> DataFrame:
    """``(from_symbol, to_symbol)``: where each old ticker went; the latest change wins."""
    return (
        distinct_events(renames)
        .groupBy(F.col("old_symbol").alias("from_symbol"))
        .agg(F.max_by("symbol", F.struct("changed_on", "symbol")).alias("to_symbol"))
    )


def _walk(walkers: DataFrame, step, held: list | None = None) -> DataFrame:
    """Advance walkers with ``step`` until none moves; return every finished walker.

    ``walkers`` has columns ``t`` (current ticker), ``hops`` and ``visited``.
    ``step(active)`` must return the active rows with a column ``_next``: the
    ticker to move to, or null when there is none.
    """
    finished = []
    held = held if held is not None else []
    iteration = 0
    active = _materialize(walkers, iteration, held)
    while True:
        iteration += 1
        # Each step is computed once: the finished and the moving walkers both read it.
        stepped = _materialize(step(active), iteration, held)
        moves = F.col("_next").isNotNull() & ~F.array_contains("visited", F.col("_next"))
        finished.append(stepped.where(~moves | moves.isNull()).drop("_next"))
        moving = stepped.where(moves).select(
            *[c for c in stepped.columns if c not in ("t", "hops", "visited", "_next")],
            F.col("_next").alias("t"),
            (F.col("hops") + 1).alias("hops"),
            F.array_append("visited", F.col("_next")).alias("visited"),
        )
        if moving.isEmpty():
            break
        active = moving
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return _settle(result, held)


def _double(links: DataFrame, follow) -> tuple[DataFrame, DataFrame]:
    """Follow links to their ends by doubling; returns those that have ended and those that never do.

    ``follow(open_links, links)`` returns the open links, each led on by the links that start where it ends.  A
    link is open if its column ``open`` is true.
    """
    rounds = links.count().bit_length() + 1  # after k rounds, a link spans 2 ** k renames
    for _ in range(rounds):
        open_ = links.where("open")
        if open_.isEmpty():
            break
        # A round reads the last one three times, so its lineage is cut each time.
        links = reliable_checkpoint(links.where("not open").unionByName(follow(open_, links)))
    return links.where("not open").drop("open"), links.where("open").drop("open")


def rename_chains(renames: DataFrame) -> DataFrame:
    """Every ticker named in a rename event, its current ticker and the renames in between."""
    events = distinct_events(renames)
    tickers = events.select(F.col("symbol").alias("ticker")).union(events.select("old_symbol")).distinct()
    held: list = []
    links = _lookup(forward_links(renames), held)
    onward = links.select(F.col("from_symbol").alias("t"), F.lit(True).alias("open"))
    first = links.select(F.col("from_symbol").alias("ticker"), F.col("to_symbol").alias("t"), F.lit(1).alias("hops")).join(onward, "t", "left")

    def follow(open_: DataFrame, all_: DataFrame) -> DataFrame:
        ahead = all_.select(F.col("ticker").alias("t"), F.col("t").alias("_t"), F.col("hops").alias("_hops"), F.col("open").alias("_open"))
        return open_.drop("open").join(ahead, "t").select("ticker", F.col("_t").alias("t"), (F.col("hops") + F.col("_hops")).alias("hops"), F.col("_open").alias("open"))

    start = reliable_checkpoint(first.select("ticker", "t", "hops", F.coalesce("open", F.lit(False)).alias("open")))
    ended, endless = _double(start, follow)
    if not endless.isEmpty():
        walkers = endless.select("ticker", F.col("ticker").alias("t"), F.lit(0).alias("hops"), F.array("ticker").alias("visited"))
        ended = ended.unionByName(_walk(walkers, lambda active: active.join(links, active["t"] == links["from_symbol"], "left").select(
            *active.columns, F.col("to_symbol").alias("_next"))).drop("visited"))
    return _settle(tickers.join(ended, "ticker", "left").select(
        "ticker", F.coalesce("t", "ticker").alias("current_symbol"), F.coalesce("hops", F.lit(0)).cast("int").alias("hops")), held)


def canonical_symbol_map(renames: DataFrame) -> DataFrame:
    """``(old_ticker, current_symbol)`` for tickers that were renamed (hops > 0)."""
    return rename_chains(renames).where(F.col("hops") > 0).select(
        F.col("ticker").alias("old_ticker"), "current_symbol"
    )


def canonicalize(df: DataFrame, renames: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Rewrite old tickers in ``symbol_col`` to the current ones; exact, whole-value matches only.

    A ticker that merely contains an old ticker is left alone.  Every row and
    every other column is kept as it is.
    """
    mapping = canonical_symbol_map(renames)
    joined = df.join(mapping, df[symbol_col] == mapping["old_ticker"], "left")
    return joined.select(
        *[F.coalesce(F.col("current_symbol"), df[symbol_col]).alias(symbol_col) if c == symbol_col else df[c]
          for c in df.columns]
    )


def _previous_tickers(events: DataFrame) -> DataFrame:
    """For each renamed-to ticker and range of days, the ticker one step back; ``open`` where there is such a step.

    On a day, the earliest change after it is undone.  From the last change on, the ticker is its own.
    """
    days = events.groupBy(F.col("symbol").alias("root"), F.col("changed_on").alias("to_date")).agg(F.min("old_symbol").alias("t"))
    in_order = Window.partitionBy("root").orderBy("to_date")
    undone = days.select("root", F.lag("to_date").over(in_order).alias("from_date"), "to_date", "t", F.lit(True).alias("open"))
    last = days.groupBy("root").agg(F.max("to_date").alias("from_date"))
    return undone.unionByName(last.select("root", "from_date", F.lit(None).cast("date").alias("to_date"), F.col("root").alias("t"), F.lit(False).alias("open")))


def asof_intervals(renames: DataFrame) -> DataFrame:
    """``(root, from_date, to_date, request_symbol)``: the ticker in use for ``root`` on each date range.

    ``from_date`` is inclusive and null for "since always"; ``to_date`` is
    exclusive and null for "until now".  Steps back are followed by doubling, where
    two ranges lead on to the days that they share.  All of it touches rename events
    only, never the (possibly huge) table of days to resolve.
    """
    steps = reliable_checkpoint(_previous_tickers(distinct_events(renames)))

    def follow(open_: DataFrame, all_: DataFrame) -> DataFrame:
        back = all_.select(F.col("root").alias("_root"), *[F.col(c).alias(f"_{c}") for c in ("from_date", "to_date", "t", "open")])
        starts, ends = F.greatest("from_date", "_from_date"), F.least("to_date", "_to_date")  # both ignore nulls
        met = open_.drop("open").join(back, (F.col("t") == F.col("_root")) & (starts.isNull() | ends.isNull() | (starts < ends)), "left")
        return met.select("root", starts.alias("from_date"), ends.alias("to_date"), F.coalesce("_t", "t").alias("t"), F.coalesce("_open", F.lit(False)).alias("open"))

    ended, endless = _double(steps, follow)
    if not endless.isEmpty():
        # Any day of such a range takes the same steps.
        day = F.coalesce("from_date", F.date_sub("to_date", 1))
        walkers = endless.select("root", "from_date", "to_date", day.alias("_d"), F.col("root").alias("t"), F.lit(0).alias("hops"), F.array("root").alias("visited"))
        one_back = steps.where("open").select(F.col("root").alias("_root"), F.col("from_date").alias("_from"), F.col("to_date").alias("_to"), F.col("t").alias("_next"))
        covers = (F.col("t") == F.col("_root")) & (F.col("_from").isNull() | (F.col("_d") >= F.col("_from"))) & (F.col("_d") < F.col("_to"))
        walked = _walk(walkers, lambda active: active.join(one_back, covers, "left").select(*active.columns, "_next"))
        ended = ended.unionByName(walked.select(*ended.columns))
    return ended.select("root", "from_date", "to_date", F.col("t").alias("request_symbol"))


def resolve_ticker_asof(pairs: DataFrame, renames: DataFrame, symbol_col: str = "symbol",
                        date_col: str = "date", out_col: str = "request_symbol",
                        ranges: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the ticker in use on ``date_col`` for the ticker in ``symbol_col``.

    Walking back from the ticker, a rename whose change date is later than the
    day undoes itself (the earliest such change first); the change day itself
    already uses the new ticker.  Rows are matched to the ranges of
    ``asof_intervals`` (pass ``ranges`` to reuse them) with one equi-join on the
    ticker; a ticker that was never the target of a rename keeps itself.
    """
    ranges = ranges if ranges is not None else asof_intervals(renames)
    day = pairs[date_col]
    cond = (
        (pairs[symbol_col] == ranges["root"])
        & (ranges["from_date"].isNull() | (day >= ranges["from_date"]))
        & (ranges["to_date"].isNull() | (day < ranges["to_date"]))
    )
    out = pairs.join(ranges, cond, "left")
    return out.select(*[pairs[c] for c in pairs.columns],
                      F.coalesce(ranges["request_symbol"], pairs[symbol_col]).alias(out_col))
