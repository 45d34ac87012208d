"""The published tables of an order job, kept current by appending changes.

A micro-batch writes only its own records, to the raw log. The tables are
defined over *parts*: raw batches and merged parts, which hold the winning
snapshot per order and the distinct lines of many batches. Both definitions are
maxima and sets, so parts may overlap, repeat or be merged in any order.

Small parts are merged now and then, each with others of about its size, so the
bytes written for a batch follow the batch, not the history. When a merge takes
in all parts, it also writes the five tables as plain Parquet. In between,
:meth:`JobTables.read` adds the later parts to what is stored.

Nothing is overwritten. Every change ends with a new numbered file in the job's
table log, which names the parts and the stored tables; readers follow the
newest. A run that stops between two writes leaves the entry before in force::

    <root>/state/<job>/log/<number>.json        what the tables consist of
    <root>/state/<job>/part=<number>/           winners and lines of merged batches
    <root>/<output>/<job>/v=<number>/<table>    the five tables as Parquet
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwright.functions import list_size, normalize_status, snapshot_rank
from snapwright.operators import latest_per_key
from snapwright.plans import marketplace as m
from snapwright.sources import lake, storage
from snapwright.sources.lake import JobLayout
from snapwright.sources.schema import RAW_SNAPSHOT, SNAPSHOT

WINNER_SCHEMA = T.StructType(list(SNAPSHOT.fields) + [T.StructField("version", T.TimestampType(), True)])
#: Parts that readers put together before some are merged.
MOST_PARTS = 50


@dataclass(frozen=True)
class Part:
    """Merged state under its number, or one batch of the raw log."""

    number: int
    rows: int
    raw: bool = False


@dataclass(frozen=True)
class Entry:
    """What a job's tables consist of: the last batch, the parts, and the stored tables if they hold all parts."""

    number: int = 0
    batch: int = -1
    date: str | None = None
    parts: tuple[Part, ...] = ()
    stored: int | None = None

    @classmethod
    def from_json(cls, text: str) -> Entry:
        fields = json.loads(text)
        return cls(**fields | {"parts": tuple(Part(**part) for part in fields["parts"])})


def parts_to_merge(rows: list[int], most: int) -> int:
    """How many of the newest parts to merge, given the rows of each, oldest first.

    Above ``most`` parts, the newest are merged with all before them that are no larger than what is merged already.
    """
    if len(rows) <= most:
        return 0
    count, total = 2, sum(rows[-2:])
    while count < len(rows) and rows[-count - 1] <= total:
        count += 1
        total += rows[-count]
    return count


class JobTables:
    def __init__(self, spark: SparkSession, layout: JobLayout, most_parts: int = MOST_PARTS, on_write: Callable[[str], None] = lambda name: None,
                 store_tables: bool = True):
        self.spark = spark
        self.layout = layout
        self.most_parts = most_parts
        self.on_write = on_write
        self.store_tables = store_tables  # without, only the state is kept
        self._made: list[tuple[int, str]] = []

    # -- the table log ------------------------------------------------------

    def current(self) -> Entry:
        log = self.layout.state("log")
        numbers = [int(name[:-5]) for name in storage.child_names(self.spark, log) if name.endswith(".json")]
        return Entry.from_json(storage.read_text(self.spark, f"{log}/{max(numbers)}.json")) if numbers else Entry()

    def _commit(self, entry: Entry) -> None:
        path = f"{self.layout.state('log')}/{entry.number}.json"
        storage.write_text(self.spark, path, json.dumps(asdict(entry)))
        self._made.append((entry.number, path))
        self.on_write("tables")
        # Readers may still use the entry before. Only what this object wrote is removed.
        kept = {entry.stored, *(part.number for part in entry.parts if not part.raw)}
        for number, path in [made for made in self._made if made[0] < entry.number - 1 and made[0] not in kept]:
            storage.delete(self.spark, path)
            self._made.remove((number, path))

    # -- state --------------------------------------------------------------

    def _raw(self, parts: tuple[Part, ...]) -> DataFrame | None:
        paths = [lake.batch_dir(self.layout.raw, part.number) for part in parts if part.raw]
        return lake.read_raw_log(self.spark, paths, RAW_SNAPSHOT) if paths else None

    def _state(self, parts: tuple[Part, ...]) -> tuple[DataFrame, DataFrame]:
        """(winning snapshots, distinct lines) over the given parts."""
        raw = self._raw(parts)
        winners, lines = ([] if raw is None else [rows] for rows in ((None, None) if raw is None else (m.candidates(raw), m.products(raw))))
        for part in parts:
            if not part.raw:
                folder = self.layout.state(f"part={part.number}")
                winners.append(self.spark.read.schema(WINNER_SCHEMA).parquet(f"{folder}/winners"))
                lines.append(self.spark.read.schema(lake.TABLE_SCHEMAS["products"]).parquet(f"{folder}/lines"))
        if not parts:
            return self.spark.createDataFrame([], WINNER_SCHEMA), self.spark.createDataFrame([], lake.TABLE_SCHEMAS["products"])
        if len(winners) == 1 and raw is None:
            return winners[0], lines[0]
        return latest_per_key(reduce(DataFrame.unionByName, winners), ["order_id"], snapshot_rank()), reduce(DataFrame.unionByName, lines).distinct()

    def _write(self, number: int, winners: DataFrame, lines: DataFrame, rows: int) -> Part:
        folder = self.layout.state(f"part={number}")
        for name, table in (("winners", winners), ("lines", lines)):
            lake.write_table(table, f"{folder}/{name}")
            self.on_write(name)
        self._made.append((number, folder))
        return Part(number, rows)

    def _tables(self, winners: DataFrame, lines: DataFrame, date: str | None) -> dict[str, DataFrame]:
        return {
            "orders": m.orders(winners), "shipments": m.shipments(winners), "products": lines,
            "sellers": m.sellers(lines), "trusted": m.trusted(lines, winners, date),
        }

    def _store(self, entry: Entry, part: Part) -> None:
        """Write the five tables from one part that holds everything, and switch to them."""
        folder = self.layout.table(f"v={entry.number}")
        for name, table in self._tables(*self._state((part,)), entry.date).items():
            write = lake.write_partitioned if name == "trusted" else lake.write_table
            write(table, f"{folder}/{name}")
            self.on_write(name)
        self._made.append((entry.number, folder))
        self._commit(replace(entry, parts=(part,), stored=entry.number))

    # -- changes ------------------------------------------------------------

    def add_batch(self, batch: int, rows: int, date: dt.date | str) -> None:
        """Take a batch of the raw log into the tables. A batch that is in them already changes nothing."""
        before = self.current()
        parts = (*(part for part in before.parts if part != Part(batch, part.rows, True)), Part(batch, rows, True))
        entry = Entry(before.number + 1, max(batch, before.batch), str(date), parts)
        count = parts_to_merge([part.rows for part in parts], self.most_parts)
        if self.store_tables and (count == len(parts) or not before.number):
            self._merge_all(entry)
        elif count:
            merged = self._write(entry.number, *self._state(parts[-count:]), sum(part.rows for part in parts[-count:]))
            self._commit(replace(entry, parts=(*parts[:-count], merged)))
        else:
            self._commit(entry)

    def _merge_all(self, entry: Entry) -> None:
        self._store(entry, self._write(entry.number, *self._state(entry.parts), sum(part.rows for part in entry.parts)))

    def store(self) -> None:
        """Write the five tables as Parquet, unless those stored hold everything."""
        entry = self.current()
        if entry.stored is None and entry.parts:
            self._merge_all(replace(entry, number=entry.number + 1))

    def rebuild(self, raw: DataFrame, date: dt.date | str) -> None:
        """Replace the tables and their state by what ``raw`` gives; they change all at once, when everything is written."""
        before = self.current()
        entry = replace(before, number=before.number + 1, date=str(date))
        self._store(entry, self._write(entry.number, m.winners(raw), m.products(raw), sum(part.rows for part in before.parts)))

    # -- reading ------------------------------------------------------------

    def paths(self) -> dict[str, str] | None:
        """Where the five tables are stored, or None while later changes are not merged."""
        stored = self.current().stored
        names = (*lake.ANALYTICS_TABLES, "trusted")
        return None if stored is None else {name: f"{self.layout.table(f'v={stored}')}/{name}" for name in names}

    def winners(self) -> DataFrame:
        """The whole winning snapshot of every order, with its parsed version."""
        return self._state(self.current().parts)[0]

    def read(self) -> dict[str, DataFrame]:
        """The five tables with every batch so far."""
        paths = self.paths()
        if paths:
            return {name: lake.read_table(self.spark, path, name) for name, path in paths.items()}
        entry = self.current()
        return self._tables(*self._state(entry.parts), entry.date)


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, orders, delivered rows, shipment entries and processing date; null where it lacks the column."""
    measures = {
        "orders": ("order_id", F.count_distinct("order_id")),
        "delivered": ("order_status", F.count_if(normalize_status("order_status") == "DELIVERED")),
        "shipment_entries": ("shipments", F.coalesce(F.sum(list_size("shipments").cast("long")), F.lit(0))),
        "processing_date": ("processing_date", F.max("processing_date")),
    }
    parts = []
    for name, table in tables.items():
        found = [how if column in table.columns else F.lit(None) for column, how in measures.values()]
        kinds = ["date" if measure == "processing_date" else "long" for measure in measures]
        values = [value.cast(kind).alias(measure) for value, kind, measure in zip(found, kinds, measures, strict=True)]
        parts.append(table.agg(F.count(F.lit(1)).alias("rows"), *values).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def order_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Published tables side by side: each order's header, number of shipments, lines, and lines of the wide table."""
    count = lambda name, column: tables[name].groupBy("order_id").agg(F.count(F.lit(1)).alias(column))
    shipments = tables["shipments"].select("order_id", list_size("shipments").cast("int").alias("shipment_count"))
    rows = tables["orders"].select("order_id", "customer_id", "order_status", "updated_at").join(shipments, "order_id", "left")
    return rows.join(count("products", "lines"), "order_id", "left").join(count("trusted", "trusted_lines"), "order_id", "left").fillna(0, ["lines", "trusted_lines"])
