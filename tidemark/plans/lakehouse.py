"""The four layers of one lakehouse and the bookkeeping its jobs share.

Each layer is a catalog database whose tables are Parquet folders under the
shared folder. A table may feed a change log (``<table>_changes`` next to
it) and may be the target of a stream, whose checkpoint folder, last
applied batch and starting position are kept as table properties.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import configure, new_run_id, shared_root
from tidemark.sinks.manifests import Manifests
from tidemark.sinks.tables import CHANGE_LOG, CHECKPOINT, ChangeLog, TableStore

APPLIED_BATCH = "tidemark.appliedBatch"
POSITION = "tidemark.sourcePosition"
LAYERS = ("landing", "bronze", "silver", "gold")


@dataclass
class Lakehouse:
    spark: SparkSession
    root: str
    prefix: str
    stores: dict[str, TableStore] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, name: str | None = None, *, create: bool = False) -> Lakehouse:
        """Open the lakehouse that is stored as ``name`` below the shared folder.

        All its tables, change logs and stream positions are there again, also in a new
        session. A name under which nothing is stored is an error, unless ``create`` is
        set. Without a name a new, empty one is made for this run alone.
        """
        configure(spark)
        kept = name is not None
        name = name or f"run_{new_run_id()}"
        root = f"{shared_root(spark)}/tidemark/{name}"
        lh = cls(spark, root, f"tm_{name}")
        if kept and not create and not any(Manifests(spark, f"{root}/manifests/{lh.prefix}_{layer}").read() for layer in LAYERS):
            raise ValueError(f"no lakehouse is stored as {name!r} in {root}")
        for layer in LAYERS:
            lh.stores[layer] = TableStore(spark, root, f"{lh.prefix}_{layer}", kept=kept)
        return lh

    @property
    def landing(self) -> TableStore:
        return self.stores["landing"]

    @property
    def bronze(self) -> TableStore:
        return self.stores["bronze"]

    @property
    def silver(self) -> TableStore:
        return self.stores["silver"]

    @property
    def gold(self) -> TableStore:
        return self.stores["gold"]

    # -- change logs ---------------------------------------------------------
    def change_log(self, store: TableStore, table: str) -> ChangeLog:
        return ChangeLog(self.spark, f"{store.folder(table)}_changes")

    def enable_change_log(self, store: TableStore, table: str) -> None:
        store.set_properties(table, {CHANGE_LOG: "true"})

    # -- stream bookkeeping ---------------------------------------------------
    def fresh_checkpoint(self, store: TableStore, table: str) -> str:
        """A new, empty checkpoint folder: how a full load clears the stream position."""
        return f"{store.folder(table)}_checkpoints/{uuid.uuid4().hex[:12]}"

    def checkpoint(self, store: TableStore, table: str) -> str:
        props = store.properties(table)
        if CHECKPOINT not in props:
            store.set_properties(table, {CHECKPOINT: self.fresh_checkpoint(store, table)})
            props = store.properties(table)
        return props[CHECKPOINT]

    @staticmethod
    def encode_position(position: tuple[dt.datetime, int] | None) -> str:
        if position is None:
            return ""
        ts, version = position
        return json.dumps({"ts": ts.astimezone(dt.timezone.utc).isoformat(), "v": int(version)})

    @staticmethod
    def decode_position(text: str | None) -> tuple[dt.datetime, int] | None:
        if not text:
            return None
        d = json.loads(text)
        return dt.datetime.fromisoformat(d["ts"]), int(d["v"])

    def read(self, layer: str, table: str) -> DataFrame:
        return self.stores[layer].read(table)

    def find(self, table: str) -> TableStore:
        """The layer that holds ``table``; the most refined one if several do."""
        for layer in reversed(LAYERS):
            if self.stores[layer].exists(table):
                return self.stores[layer]
        raise ValueError(f"no layer holds a table {table!r}")
