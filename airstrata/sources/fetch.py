"""Fetching snapshots from the air-quality service, distributed over executors.

Requests are spread over `partitions` tasks, so the partition count bounds concurrent
calls to the service. The transport is injected: a callable taking the request's
parameters and returning (http_status, body_text, error_text). recorded_snapshots() takes the
replies from a table instead, to repeat a run or to catch up on one whose replies were kept.
A failed location is recorded and skipped; the run fails only if every location failed.
Fetching has side effects, so the fetched result is checkpointed once before it is archived
and counted.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.timeutil import run_stamp
from airstrata.schemas import ENVELOPE_FIELDS, REQUEST_VARIABLES, payload_schema
from airstrata.session import ensure_checkpoint_dir

Transport = Callable[[dict], tuple]

FETCH_RESULT_SCHEMA = (
    "city_slug string, city_name string, state string, latitude double, longitude double, "
    "fetched_at_utc string, status string, http_status int, latency_ms int, error string, "
    "body string"
)


def http_transport(url: str, timeout: float = 30.0) -> Transport:
    """A transport doing one HTTPS GET per request, without retries."""

    def call(params: dict) -> tuple:
        import urllib.error
        import urllib.parse
        import urllib.request

        query = urllib.parse.urlencode(params)
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"HTTP {exc.code}: {exc.reason}"
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"

    return call


def reply_error(status: int | None, body: str | None, error: str | None = None) -> str | None:
    """Why a reply is no snapshot, or None for a good one: status 200 and a JSON object."""
    if error is not None or status != 200 or body is None:
        return error or ("no response" if status is None else f"HTTP {status}")
    try:
        return None if isinstance(json.loads(body), dict) else "not a JSON object"
    except ValueError as exc:
        return f"invalid JSON: {exc}"


def _fetch_partitions(transport: Transport, clock: Callable[[], dt.datetime]):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for req in batch.to_dict("records"):
                params = {
                    "latitude": req["latitude"],
                    "longitude": req["longitude"],
                    "hourly": req["hourly"],
                    "past_days": int(req["past_days"]),
                    "forecast_days": int(req["forecast_days"]),
                    "timezone": req["timezone"],
                }
                started = time.monotonic()
                status, body, error = transport(params)
                latency = int((time.monotonic() - started) * 1000)
                error = reply_error(status, body, error)
                out.append({
                    **{k: req[k] for k in ENVELOPE_FIELDS},
                    "fetched_at_utc": clock().isoformat(),
                    "status": "failed" if error else "ok",
                    "http_status": status,
                    "latency_ms": latency if status is not None else None,
                    "error": error,
                    "body": None if error else body,
                })
            yield pd.DataFrame(out, columns=[c.split()[0] for c in FETCH_RESULT_SCHEMA.split(", ")])

    return fetch


def _ship_by_value(*functions) -> None:
    """Send this module and the modules defining the given callables to executors by
    value, so tasks work whether or not those modules are installed there."""
    modules = {__name__} | {getattr(f, "__module__", None) for f in functions}
    for name in modules - {None, "__main__", "builtins"}:
        module = sys.modules.get(name)
        if module is not None and not name.startswith(("pyspark", "datetime")):
            cloudpickle.register_pickle_by_value(module)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def fetch_snapshots(requests: DataFrame, transport: Transport,
                    clock: Callable[[], dt.datetime] = _utc_now, partitions: int = 8,
                    variables: Sequence[str] = REQUEST_VARIABLES) -> DataFrame:
    """Call the service once per request row; one result row per request, with the
    location envelope, fetch time, outcome and the payload parsed with its schema."""
    _ship_by_value(transport, clock)
    spread = requests.repartition(partitions)
    fetched = spread.mapInPandas(_fetch_partitions(transport, clock), FETCH_RESULT_SCHEMA)
    return _parsed(fetched, variables)


def _parsed(fetched: DataFrame, variables: Sequence[str]) -> DataFrame:
    return fetched.withColumn("payload", F.from_json("body", payload_schema(variables))).drop("body")


def recorded_snapshots(requests: DataFrame, replies: DataFrame,
                       variables: Sequence[str] = REQUEST_VARIABLES) -> DataFrame:
    """The result of fetch_snapshots() from recorded replies (one per location at most).

    The fetch time is when the reply came. A request without a recorded reply failed, and
    replies nobody asked for are left out.
    """
    _ship_by_value()

    @F.pandas_udf("string")
    def error_of(status: pd.Series, body: pd.Series) -> pd.Series:
        pairs = zip(status.astype(object).where(status.notna(), None), body)
        return pd.Series([reply_error(None if s is None else int(s), b) for s, b in pairs],
                         dtype=object)

    answered = requests.select(*ENVELOPE_FIELDS).join(
        replies.select("city_slug", "replied_at_utc", "http_status", "body"), "city_slug", "left")
    judged = answered.withColumn("error", error_of("http_status", "body"))
    return _parsed(judged.select(
        *ENVELOPE_FIELDS, F.col("replied_at_utc").alias("fetched_at_utc"),
        F.when(F.col("error").isNull(), "ok").otherwise("failed").alias("status"), "http_status",
        F.lit(None).cast("int").alias("latency_ms"), "error",
        F.when(F.col("error").isNull(), F.col("body")).alias("body")), variables)


def run_outcome(fetched: DataFrame) -> DataFrame:
    """One row: successes, failures, sorted failed locations, and whether all failed."""
    failed = F.col("status") == "failed"
    out = fetched.agg(
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(failed).alias("n_failed"),
        F.sort_array(F.collect_set(F.when(failed, F.col("city_slug")))).alias("failed_slugs"),
    )
    return out.withColumn("run_failed", F.col("n_ok") == 0)


def archive_snapshots(fetched: DataFrame, run_ts: dt.datetime, prefix: str) -> DataFrame:
    """Successful fetches as archive rows, named <prefix>/<yyyy-MM-dd>/<slug>_<stamp>.json."""
    stamp_ts = F.lit(run_ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    day = F.date_format(stamp_ts, "yyyy-MM-dd")
    name = F.concat(F.lit(prefix.rstrip("/") + "/"), day, F.lit("/"), F.col("city_slug"),
                    F.lit("_"), run_stamp(stamp_ts), F.lit(".json"))
    ok = fetched.where(F.col("status") == "ok")
    return ok.select(name.alias("filename"), *ENVELOPE_FIELDS, "fetched_at_utc",
                     F.lit("air-quality-service").alias("source"), "payload")


def materialise(fetched: DataFrame) -> DataFrame:
    """Pin fetch results so the service is called once, whatever reads them later."""
    ensure_checkpoint_dir(fetched.sparkSession)
    return fetched.checkpoint(eager=True)
