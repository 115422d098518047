"""Alerts for addresses that move again after a long silence, while transaction lines arrive in any order.

What is known of an address is a short list of spells: stretches of time in which it never stopped sending for
``silence_seconds``.  A late transaction can start, lengthen or join spells, so alerts are corrected as lines arrive.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlens.sources.lines import transaction_fields
from ledgerlens.streaming.jobs import append_to_table

YEAR = 365 * 86400

#: First and last time of a spell, and the smallest hash sent at its first time.
Spell = tuple[int, int, str]

SPELLS = "address string, sent boolean, begin long, end long, hash string"
KNOWN = "begins array<long>, ends array<long>, hashes array<string>, received long, version long"
CHANGES = "address string, woke_at long, silent_since long, hash string, version long"


def join_spells(spells: Iterable[Spell], silence_seconds: int) -> list[Spell]:
    """Spells in order of time, those less than ``silence_seconds`` apart put together."""
    joined: list[Spell] = []
    for begin, end, name in sorted(spells, key=lambda s: (s[0], s[2])):
        if joined and begin - joined[-1][1] < silence_seconds:
            first, last, first_name = joined[-1]
            joined[-1] = (first, max(last, end), first_name)
        else:
            joined.append((begin, end, name))
    return joined


def find_alerts(spells: list[Spell], received: int | None, silence_seconds: int) -> dict[int, tuple[int, str]]:
    """The start of each spell that follows a silence: when the silence began, and the spell's first hash."""
    ends = [received, *[end for _, end, _ in spells]]
    return {begin: (since, name) for (begin, _, name), since in zip(spells, ends) if since is not None and begin - since >= silence_seconds}


def _combined(silence_seconds: int):
    """Puts the spells of each address within an Arrow batch together, so that busy addresses send few rows to their state."""

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sent, received = defaultdict(list), {}
            for address, is_sent, begin, end, name in batch.itertuples(index=False):
                if is_sent:
                    sent[address].append((begin, end, name))
                else:
                    received[address] = min(begin, received.get(address, begin))
            rows = [(address, True, *spell) for address, spells in sent.items() for spell in join_spells(spells, silence_seconds)]
            rows += [(address, False, at, at, "") for address, at in received.items()]
            yield pd.DataFrame(rows, columns=list(batch.columns))

    return combine


def _updated(silence_seconds: int):
    """Adds new spells to what is known of an address, and gives the alerts that are new, changed or (without a time) withdrawn."""

    def update(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        begins, ends, hashes, received, version = state.get if state.exists else ([], [], [], None, 0)
        spells = list(zip(begins, ends, hashes))
        before = find_alerts(spells, received, silence_seconds)
        for batch in batches:
            rows = list(zip(*(batch[c].tolist() for c in ("sent", "begin", "end", "hash"))))
            spells = join_spells(spells + [row[1:] for row in rows if row[0]], silence_seconds)
            received = min([at for is_sent, at, *_ in rows if not is_sent] + ([] if received is None else [received]), default=None)
        state.update(([s[0] for s in spells], [s[1] for s in spells], [s[2] for s in spells], received, version + 1))
        now = find_alerts(spells, received, silence_seconds)
        changed = [(key[0], at, *now.get(at, (None, None)), version + 1) for at in before.keys() | now.keys() if before.get(at) != now.get(at)]
        if changed:
            yield pd.DataFrame(changed, columns=["address", "woke_at", "silent_since", "hash", "version"]).astype({"silent_since": "Int64"})

    return update


def dormant_address_alerts(
    spark: SparkSession, lines: DataFrame, sink_path: str, checkpoint: str, silence_seconds: int = YEAR
) -> DataFrame:
    """One row for each time that an address sends again after at least ``silence_seconds`` without sending.

    The silence of an address that had never sent begins when it first received.  The result does not depend on
    the order in which lines arrive or on batches; repeated lines change nothing.
    """
    if silence_seconds < 1:
        raise ValueError("a silence lasts at least one second")
    rows = transaction_fields(lines, [("at=block_timestamp", "timestamp"), ("hash", "raw"), "from_address", "to_address"]).where("at IS NOT NULL")
    sides = F.array(
        F.struct(F.col("from_address").alias("address"), F.lit(True).alias("sent"), "hash"),
        F.struct(F.col("to_address").alias("address"), F.lit(False).alias("sent"), "hash"),
    )
    moments = rows.select("at", F.inline(sides)).where("address IS NOT NULL").select("address", "sent", F.col("at").alias("begin"), F.col("at").alias("end"), "hash")
    changes = moments.mapInPandas(_combined(silence_seconds), SPELLS).groupBy("address").applyInPandasWithState(
        _updated(silence_seconds), CHANGES, KNOWN, "append", GroupStateTimeout.NoTimeout
    )
    return current_alerts(append_to_table(spark, changes, sink_path, checkpoint))


def current_alerts(written: DataFrame) -> DataFrame:
    """The alerts that still hold, each as it was written last."""
    latest = written.groupBy("address", "woke_at").agg(F.max_by(F.struct("silent_since", "hash"), "version").alias("latest"))
    return latest.select("address", "woke_at", "latest.*").where("silent_since IS NOT NULL")
