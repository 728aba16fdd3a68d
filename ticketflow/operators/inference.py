"""Model calls as a distributed batch operator.

``complete`` sends one request per row from inside ``mapInPandas``: rows
stay partitioned by Spark, one client is built per partition (not per row,
not on the driver), and each row is retried on transient errors with
exponential backoff and full jitter.  Output rows are a pure function of
input rows, so a retried task replaces its output instead of adding to it;
callers write the result once (model calls cost money and are not
repeatable) and feed every sink from the written copy.

A client is any object with ``invoke(prompt, context) -> str`` that raises
``TransientModelError`` for throttling, timeouts, unavailable service or a
model that is not ready, and ``ModelError`` for anything permanent.  The
context holds the attempt number and the completion settings: ``model``,
``temperature`` and ``max_tokens``, as far as they are given.
"""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ticketflow.session import ship_package


class ModelError(Exception):
    """A permanent failure: the request is not retried."""

    kind = "model_error"


class TransientModelError(ModelError):
    """Throttling, timeout, service unavailable or model not ready: retried."""

    def __init__(self, kind: str, message: str = ""):
        super().__init__(message or kind)
        self.kind = kind


# Completion settings of the language-model steps.
STEP_SETTINGS = {"reply": {"temperature": 0.7, "max_tokens": 1000}, "judge": {"temperature": 0.2, "max_tokens": 200},
                 "synthesis": {"temperature": 0.7, "max_tokens": 500}}
MAX_ATTEMPTS = 4
BASE_DELAY_SECONDS = 1.0


def backoff_delays(max_attempts: int = MAX_ATTEMPTS, base: float = BASE_DELAY_SECONDS,
                   rng: random.Random | None = None) -> list[float]:
    """Waits before attempts 2..n: full jitter over ``base * 2**k``."""
    rng = rng or random.Random()
    return [rng.uniform(0, base * (2 ** k)) for k in range(max_attempts - 1)]


def call_with_retry(client, prompt: str, context: dict, max_attempts: int = MAX_ATTEMPTS,
                    base_delay: float = BASE_DELAY_SECONDS,
                    sleep: Callable[[float], None] = time.sleep,
                    rng: random.Random | None = None) -> tuple[str | None, str | None, int]:
    """Call once, retrying transient errors; returns ``(text, error, attempts)``."""
    delays = backoff_delays(max_attempts, base_delay, rng)
    attempt = 0
    while True:
        attempt += 1
        try:
            text = client.invoke(prompt, dict(context, attempt=attempt))
            if text is None:
                return None, "empty answer", attempt
            return text, None, attempt
        except TransientModelError as exc:
            if attempt >= max_attempts:
                return None, exc.kind, attempt
            if base_delay > 0:
                sleep(delays[attempt - 1])
        except ModelError as exc:
            return None, getattr(exc, "kind", "model_error") or "model_error", attempt
        except Exception as exc:  # a client bug must not kill the partition
            return None, f"client_error: {type(exc).__name__}", attempt


def complete(df: DataFrame, client_factory: Callable[[], object], prompt_col: str = "prompt",
             context_cols: tuple[str, ...] = (), keep: tuple[str, ...] | None = None,
             max_attempts: int = MAX_ATTEMPTS, base_delay: float = BASE_DELAY_SECONDS,
             sleep: Callable[[float], None] = time.sleep, concurrency: int = 1,
             settings: dict | None = None) -> DataFrame:
    """Add ``text``, ``error`` and ``attempts`` by calling a model once per row.

    ``client_factory`` is called once per partition on the executor;
    ``context_cols`` and ``settings`` are handed to the client with each prompt.  Exactly one
    of ``text`` and ``error`` is non-null.  ``concurrency`` > 1 keeps that
    many requests in flight per partition (the client must be thread-safe);
    the number of partitions times ``concurrency`` bounds the load on the
    model service.  Filter and project before this operator: Catalyst
    cannot push predicates through it.
    """
    ship_package(df.sparkSession)
    keep = tuple(keep if keep is not None else [c for c in df.columns if c not in context_cols])
    fields = [f for f in df.schema.fields if f.name in keep]
    out_schema = T.StructType(fields + [T.StructField("text", T.StringType()),
                                        T.StructField("error", T.StringType()),
                                        T.StructField("attempts", T.IntegerType())])
    cols = list(dict.fromkeys(list(keep) + [prompt_col] + list(context_cols)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        pool = ThreadPoolExecutor(concurrency) if concurrency > 1 else None

        def one(rec):
            ctx = {**(settings or {}), **{c: rec.get(c) for c in context_cols}}
            return call_with_retry(client, rec[prompt_col], ctx, max_attempts, base_delay, sleep)

        for pdf in batches:
            records = pdf.to_dict("records")
            results = list(pool.map(one, records)) if pool else [one(r) for r in records]
            texts = [r[0] for r in results]
            errors = [r[1] for r in results]
            attempts = [r[2] for r in results]
            out = pdf[list(keep)].copy()
            out["text"] = texts
            out["error"] = errors
            out["attempts"] = pd.array(attempts, dtype="Int32")
            yield out

    return df.select(*cols).mapInPandas(run, out_schema)
