"""Request quotes from the quote API for every listed symbol, on the executors.

The symbols are spread over ``partitions`` tasks and each task requests its
symbols with a fetcher, a picklable callable ``fetch(symbol) -> (status,
body)``. The default :class:`UrlFetcher` fills a URL template and reads it
with ``urllib`` (HTTP(S), or ``file:`` for a recorded mirror of the API).

Spark may run a task again after a failure, so a fetch can repeat: write
the responses to a table once, before anything parses them.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.keyed import latest
from tidemark.schemas import RESPONSES

Fetcher = Callable[[str], tuple[int, str | None]]


@dataclass(frozen=True)
class UrlFetcher:
    """Fetch ``template.format(symbol=..., range=..., interval=...)``.

    HTTP errors keep their status and body; unreachable hosts, timeouts and
    missing ``file:`` entries become status 404 or 503 with no body.
    """

    template: str
    range: str = "3mo"
    interval: str = "1d"
    timeout: float = 30.0

    def url(self, symbol: str) -> str:
        return self.template.format(
            symbol=urllib.parse.quote(symbol, safe=""), range=self.range, interval=self.interval
        )

    def __call__(self, symbol: str) -> tuple[int, str | None]:
        try:
            with urllib.request.urlopen(self.url(symbol), timeout=self.timeout) as resp:
                status = getattr(resp, "status", None) or 200
                return int(status), resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", "replace") if err.fp else None
            return int(err.code), body
        except urllib.error.URLError as err:
            # A missing entry of a file: mirror is "not found"; anything else
            # (unreachable host, refused connection) is "unavailable".
            return (404 if isinstance(err.reason, FileNotFoundError) else 503), None
        except FileNotFoundError:
            return 404, None
        except (TimeoutError, OSError):
            return 503, None


def fetch_responses(symbols: DataFrame, fetcher: Fetcher, *, partitions: int | None = None) -> DataFrame:
    """One stored response per symbol of ``symbols`` (column ``symbol``).

    ``response_id`` is a hash of the symbol and request time; ``requested_at``
    is when the task sent the request.
    """
    n = partitions or int(symbols.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for sym in pdf["symbol"]:
                sent = dt.datetime.now(dt.timezone.utc)
                try:
                    status, body = fetcher(sym)
                except Exception:  # one failed request must not stop the others
                    status, body = 503, None
                rows.append((sym, pd.Timestamp(sent), status, body))
            yield pd.DataFrame(rows, columns=["symbol", "requested_at", "status", "body"])

    fetched = symbols.select("symbol").repartition(n, "symbol").mapInPandas(
        run, "symbol string, requested_at timestamp, status int, body string"
    )
    rid = F.xxhash64("symbol", "requested_at")
    return fetched.select(rid.alias("response_id"), "symbol", "requested_at", "status", "body").select(
        *[F.col(f.name).cast(f.dataType) for f in RESPONSES.fields]
    )


def recorded_answers(symbols: DataFrame, responses: DataFrame) -> DataFrame:
    """The latest stored response for every symbol of ``symbols``, as if it had just been requested.

    Replays a day from ``responses`` without the API. A symbol is matched exactly; one
    without a response is answered by status 404.
    """
    newest = latest(responses, ["symbol"], [F.desc("requested_at"), F.desc("response_id")])
    found = symbols.select("symbol").join(newest, "symbol", "left")
    sent = F.coalesce("requested_at", F.current_timestamp())
    return found.select(
        F.coalesce("response_id", F.xxhash64("symbol", sent)).alias("response_id"),
        "symbol",
        sent.alias("requested_at"),
        F.coalesce("status", F.lit(404)).alias("status"),
        "body",
    )
