"""Chat sessions as a stream: closed by event time, with bounded state.

A conversation's session ends when nothing was said for the gap. The stream keeps one open session for each
conversation, with its last messages only, and a timer at its end; when the
stream's clock (the watermark) passes it, the session is written out and forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

MESSAGE = "struct<at:long,turn:long,role:string,text:string>"
OPEN_SESSION = f"started long, last long, n_messages long, messages array<{MESSAGE}>"
SESSION = f"conv_id long, started_at timestamp, last_activity timestamp, expires_at timestamp, n_messages long, messages array<{MESSAGE}>"


def _follow(gap_us: int, keep_messages: int):
    def closed(conv_id: int, session: tuple) -> dict:
        started, last, n, messages = session
        at = {name: pd.Timestamp(us, unit="us", tz="UTC") for name, us in
              (("started_at", started), ("last_activity", last), ("expires_at", last + gap_us))}
        kept = [dict(zip(("at", "turn", "role", "text"), m)) for m in messages]
        return {"conv_id": conv_id, **at, "n_messages": n, "messages": kept}

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        session = tuple(state.get) if state.exists else None
        out = []
        if state.hasTimedOut:
            out.append(closed(key[0], session))
            session = None
        # A batch's messages of one conversation are put in order; only their number is unbounded between two triggers.
        new = [row for batch in batches for row in batch[["at", "turn", "role", "text"]].itertuples(index=False, name=None)]
        for message in sorted(new, key=lambda m: m[:2]):
            at = int(message[0])
            if session and at > session[1] + gap_us:
                out.append(closed(key[0], session))
                session = None
            if session:
                started, last, n, messages = session
                latest = sorted([*map(tuple, messages), message], key=lambda m: m[:2])[-keep_messages:]
                session = (min(started, at), max(last, at), n + 1, latest)
            else:
                session = (at, at, 1, [message])
        if session:
            state.update((session[0], session[1], session[2], [tuple(m) for m in session[3]]))
            # Timers must lie ahead of the watermark; a late session ends at the next trigger.
            ends = (session[1] + gap_us) // 1000 + 1
            state.setTimeoutTimestamp(max(ends, state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()
        yield pd.DataFrame(out, columns=["conv_id", "started_at", "last_activity", "expires_at", "n_messages", "messages"])

    return run


def session_stream(messages: DataFrame, gap_minutes: int = 120, keep_messages: int = 100, lateness: str = "10 minutes") -> DataFrame:
    """Ended sessions of a stream of ``messages`` (conv_id, turn, role, text, ts),
    each with its last ``keep_messages`` messages.

    Messages may arrive ``lateness`` after newer ones. Messages without a time or a conversation are left out."""
    timed = messages.where("ts IS NOT NULL AND conv_id IS NOT NULL").withWatermark("ts", lateness)
    rows = timed.select("conv_id", "ts", F.unix_micros("ts").alias("at"), F.coalesce("turn", F.lit(-1)).alias("turn"), "role", "text")
    return rows.groupBy("conv_id").applyInPandasWithState(
        _follow(gap_minutes * 60_000_000, keep_messages), SESSION, OPEN_SESSION, "append", GroupStateTimeout.EventTimeTimeout
    )
