"""A star schema that grows by merges, which may run at the same time.

Each merge takes named batches of order lines (delivered files, or one past year) that no
merge before it has taken.  It parses these lines only, adds the members and facts that
they bring, checks the result, and publishes it as one commit.  If another merge commits
first, this one numbers its members and facts again after the other's and tries again.
So keys stay dense and unique, no batch is lost or taken twice, and a merge that stops
half way leaves nothing behind that a reader would see.

A table is a list of parts.  A merge writes one part for each table, and joins it with
earlier parts that are not much larger, so the number of parts grows with the logarithm of
the table and every row is rewritten a few times at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfreight import schemas
from starfreight.operators import dimensions as dims
from starfreight.operators import facts
from starfreight.operators.clean import parse_order_lines, surviving_lines
from starfreight.operators.integrity import STAR_KEYS, STAR_REFERENCES, check_references, check_unique
from starfreight.operators.numbering import dense_number
from starfreight.plans.star import spread
from starfreight.sources.commit_log import CommitLog
from starfreight.sources.quoted_csv import read_order_files
from starfreight.sources.storage import file_system, list_files, run_concurrently

# Facts and all their keys in one table; the three fact tables are projections of it.
KEYED_LINES, DAILY_TOTALS = facts.KEYED_LINES, facts.DAILY_TOTALS
# Lines without valid dates, and the names of the batches taken.
SET_ASIDE, BATCHES = "_set_aside", "_batches"

# A part is rewritten with a later one until it is this many times larger.
GROWTH = 2
ROWS_PER_FILE = 4_000_000


class RulesBroken(ValueError):
    """A merge would have broken a rule of the star, so it was not published."""


@dataclass
class SharedStar:
    """The star below ``root``, a folder that all its writers and readers share."""

    spark: SparkSession
    root: str
    _made: set[str] = field(default_factory=set)

    @property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, self.root)

    def _state(self, number: int) -> dict:
        return self.log.read(number) if number else {"parts": {}, "last_key": {}}

    def _read(self, state: dict, table: str) -> DataFrame | None:
        paths = [part["path"] for part in state["parts"].get(table, [])]
        return self.spark.read.schema(state["schemas"][table]).parquet(*paths) if paths else None

    def tables(self, number: int | None = None) -> dict[str, DataFrame]:
        """All tables of a commit (the latest by default): the ten of the star, and those beside it."""
        number = self.log.latest() if number is None else number
        if not number:
            raise FileNotFoundError(f"no star under {self.root}")
        state = self._state(number)
        tables = {name: self._read(state, name) for name in state["parts"]}
        return tables | {name: build(tables[KEYED_LINES]) for name, build in facts.FACT_BUILDERS.items()}

    @contextmanager
    def reading(self) -> Iterator[dict[str, DataFrame]]:
        """The tables of the latest commit, whose files stay until the block ends."""
        with self.log.lease(self.log.latest()) as number:
            yield self.tables(number)

    def last_fact(self, number: int) -> int:
        """The largest fact id of a commit; later facts have larger ones."""
        return self._state(number)["last_key"].get("fact_id", 0)

    def taken(self, number: int | None = None) -> set[str]:
        """The names of the batches that the star holds.  Each is listed by its source anyway."""
        batches = self._read(self._state(self.log.latest() if number is None else number), BATCHES)
        return set() if batches is None else {r.name for r in batches.collect()}

    def merge(self, names: list[str], read: Callable[[list[str]], DataFrame], category_lookup: DataFrame,
              region_lookup: DataFrame) -> int | None:
        """Merge those of the batches ``names`` that the star lacks; the number of the new commit.

        ``read`` gives the order lines of the batches it is called with, and is never
        called with one that was taken before.  Without new batches nothing is done and
        the result is None.  Raises ``RulesBroken`` and publishes nothing if a key would
        repeat or point to nothing.
        """
        fresh, run, staged = None, "", None
        while True:
            base = self.log.latest()
            state, taken = self._state(base), self.taken(base)
            left = [name for name in names if name not in taken]
            if not left:
                return None
            if left != fresh:
                fresh, run = left, f"{self.root}/data/{uuid.uuid4().hex}"
                staged = self._stage(read(left), f"{run}/staged")
            new = self._build(state, staged, left, f"{run}/{base + 1}", category_lookup, region_lookup)
            if self.log.commit(base + 1, new):
                return base + 1

    def _write(self, table: DataFrame, path: str, rows: int | None = None) -> DataFrame:
        self._made.add(path)
        if rows is not None:
            table = table.coalesce(1 + rows // ROWS_PER_FILE)
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def _stage(self, raw: DataFrame, path: str) -> DataFrame:
        """The parsed lines, with their dates as written."""
        written = spread(raw).withColumns({"raw_order_ts": F.col("order_ts"), "raw_ship_ts": F.col("ship_ts")})
        return self._write(parse_order_lines(written), path)

    def _build(self, state: dict, staged: DataFrame, names: list[str], path: str, category_lookup: DataFrame,
               region_lookup: DataFrame) -> dict:
        """Write the parts that ``staged`` adds to ``state``, check them, and return the new state."""
        batch = surviving_lines(staged)
        last = dict(state["last_key"])
        new: dict[str, DataFrame] = {}
        members: dict[str, DataFrame] = {}

        def add_members(name: str) -> None:
            known = self._read(state, name) if state["parts"] else None
            key = dims.DATA_DIMENSIONS[name][1]
            new[name] = self._write(new_members(batch, known, name, last.get(key, 0)), f"{path}/new/{name}")
            members[name] = new[name] if known is None else known.unionByName(new[name])

        run_concurrently([lambda n=name: add_members(n) for name in dims.DATA_DIMENSIONS])
        new[KEYED_LINES] = self._write(facts.keyed_facts(
            batch, members["dim_date"], members["dim_customer"], members["dim_product"], members["dim_shipping_mode"],
            category_lookup, region_lookup, last.get("fact_id", 0)), f"{path}/new/{KEYED_LINES}")
        members |= {"dim_category": dims.dim_category(category_lookup), "dim_order_region": dims.dim_order_region(region_lookup)}
        counts = self._checked(new, members, last, batch)
        for name, key in {**{n: d[1] for n, d in dims.DATA_DIMENSIONS.items()}, KEYED_LINES: "fact_id"}.items():
            last[key] = last.get(key, 0) + counts[name]

        totals = facts.daily_totals(new[KEYED_LINES], members["dim_date"])
        known = self._read(state, DAILY_TOTALS) if state["parts"] else None
        if known is not None:
            sums = [c for c in totals.columns if c != "full_date"]
            totals = totals.unionByName(known).groupBy("full_date").agg(*[F.sum(c).alias(c) for c in sums])
        aside = staged.where("order_ts is null or ship_ts is null").select("line_no", "raw_order_ts", "raw_ship_ts")
        batches = self.spark.createDataFrame([(name,) for name in names], "name string")
        whole = {DAILY_TOTALS: totals, "dim_category": members["dim_category"], "dim_order_region": members["dim_order_region"]}
        parts = dict(state["parts"])

        def publish(name: str, table: DataFrame) -> None:
            written = f"{path}/new/{name}" if name in new else None
            parts[name] = self._grown([] if name in whole else state["parts"].get(name, []), table, counts.get(name), f"{path}/{name}", written)

        tables = {**new, **whole, SET_ASIDE: aside, BATCHES: batches}
        run_concurrently([lambda n=name, t=table: publish(n, t) for name, table in tables.items()])
        return {"parts": parts, "last_key": last, "schemas": {name: _ddl(table) for name, table in tables.items()}}

    def _grown(self, parts: list[dict], new: DataFrame, rows: int | None, path: str, written: str | None) -> list[dict]:
        """``parts`` with the rows of ``new``, joined with the last parts that are not much larger.

        ``written`` is where ``new`` lies already, if it does.
        """
        rows = new.count() if rows is None else rows
        kept, old = list(parts), []
        if not rows and kept:
            return kept
        while kept and kept[-1]["rows"] <= GROWTH * rows:
            old.append(kept.pop())
            rows += old[-1]["rows"]
        if written and not old:
            return [*kept, {"path": written, "rows": rows}]
        if old:
            new = new.unionByName(self.spark.read.schema(new.schema).parquet(*[part["path"] for part in old]))
        self._write(new, path, rows)
        return [*kept, {"path": path, "rows": rows}]

    def _checked(self, new: dict[str, DataFrame], members: dict[str, DataFrame], last: dict[str, int], batch: DataFrame) -> dict[str, int]:
        """The rows of each new part, after checking its keys; earlier parts passed the same checks.

        New keys must go on from the last ones without gap or repeat, every line must
        give one fact, members must differ, and keys of facts must exist.
        """
        broken, counts = [], {}
        keys = {name: d[1] for name, d in dims.DATA_DIMENSIONS.items()} | {KEYED_LINES: "fact_id"}
        found = None
        for name, key in keys.items():
            row = new[name].agg(F.lit(name).alias("name"), F.count("*").alias("rows"), F.count_distinct(key).alias("keys"),
                                F.min(key).alias("low"), F.max(key).alias("high"))
            found = row if found is None else found.unionByName(row)
        for r in found.collect():
            counts[r.name] = r.rows
            first = last.get(keys[r.name], 0) + 1
            if r.rows and (r.keys, r.low, r.high) != (r.rows, first, first + r.rows - 1):
                broken.append(f"{r.name} repeats or skips keys")
        lines = batch.count()
        if counts[KEYED_LINES] != lines:
            broken.append(f"{lines} lines gave {counts[KEYED_LINES]} facts")
        repeated = check_unique([(name, members[name], STAR_KEYS[name]) for name in ("dim_category", "dim_order_region")])
        dangling = check_references({"fact_sales": facts.fact_sales(new[KEYED_LINES]), **members}, {"fact_sales": STAR_REFERENCES["fact_sales"]})
        rules = repeated.unionByName(dangling).where("violations > 0")
        broken += [f"{r.table_name}.{r.column_name}: {r.violations} rows" for r in rules.collect()]
        if broken:
            raise RulesBroken("; ".join(broken))
        return counts

    def tidy(self) -> list[str]:
        """Remove the files that this object wrote and no reader needs any more; the paths removed.

        Those of the latest commit and of commits that are being read stay.  Files of
        other sessions are never touched.
        """
        latest = self.log.latest()
        needed = {part["path"] for number in {latest, *self.log.leased()} - {0}
                  for parts in self._state(number)["parts"].values() for part in parts}
        removed = sorted(self._made - needed)
        for path in removed:
            fs, made = file_system(self.spark, path)
            fs.delete(made, True)
            self._made.discard(path)
        return removed


def merge_new_files(star: SharedStar, folder: str, category_lookup: DataFrame, region_lookup: DataFrame) -> int | None:
    """Merge the export files below ``folder`` that the star has not taken yet; no other is opened.

    Files are taken in the order of their paths.  Returns the new commit, or None if there is no new file.
    """
    paths = sorted(list_files(star.spark, folder))
    return star.merge(paths, lambda new: read_order_files(star.spark, new), category_lookup, region_lookup)


def _ddl(table: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)


def new_members(batch: DataFrame, known: DataFrame | None, name: str, last: int) -> DataFrame:
    """Tuples of dimension ``name`` that ``batch`` has and ``known`` lacks, keyed after ``last`` by first appearance."""
    grain, key, renames = dims.DATA_DIMENSIONS[name]
    groups = batch.groupBy(*grain).agg(F.min("line_no").alias("_first"))
    if known is not None:
        same = F.lit(True)
        held = known.select(*[F.col(renames.get(c, c)).alias(f"_k_{c}") for c in grain])
        for c in grain:
            same &= groups[c].eqNullSafe(held[f"_k_{c}"])
        groups = groups.join(held, same, "left_anti")
    return dims.shape_dimension(name, dense_number(groups, "_first", key, last).select(key, *grain, "_first"))


def described_facts(star: dict[str, DataFrame]) -> DataFrame:
    """Every fact with what its keys stand for instead of the keys."""
    facts_ = star[KEYED_LINES].drop("customer_id", "product_id").withColumnsRenamed({"sales": "sales_value", "profit": "profit_value"})
    return (facts_
            .join(star["dim_date"].select("date_id", "date_time"), "date_id", "left")
            .join(star["dim_customer"], "customer_key", "left")
            .join(star["dim_product"], "product_key", "left")
            .join(star["dim_shipping_mode"], "shipping_mode_id", "left")
            .join(star["dim_order_region"], "order_region_id", "left")
            .select("date_time", "customer_id", "segment", "city", "state", "country", "category_name", "product_id", "department",
                    "price", "shipping_mode_name", "order_region_name", "sales_value", "profit_value", "shipping_delay", "is_late"))
