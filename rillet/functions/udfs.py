"""User-defined functions callable from SQL, and per-task resources for row mapping.

The native jobs never need these: address placement is the range join in
``operators.ranges`` and means are built-in ``avg``.  They exist for users who
call functions by name in SQL text or need a client per task.  All run on
Arrow batches, never row by row.

* ``ip_parser(ip)``: ``province-city`` from an injected resolver.
* ``avg_price(x)``: mean of non-null values, from ``RunningMean``.
* ``map_with_resource``: set up a resource once per task, map every row, tear down.
"""

from __future__ import annotations

import json
import math
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.sizing import DEFAULT_BROADCAST_ROWS, has_at_most
from rillet.session import ship_package

_DOTTED = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})\Z"
# Characters at or below U+0020, trimmed from both ends of an address.
_EDGE_CHARS = "".join(chr(c) for c in range(33))


def ipv4_numbers(ips: pd.Series) -> pd.Series:
    """Unsigned numbers of (trimmed) dotted addresses; NaN when invalid or missing."""
    trimmed = ips.astype("object").str.strip(_EDGE_CHARS)
    parts = trimmed.str.extract(_DOTTED).astype("float64")
    valid = (parts <= 255).all(axis=1) & parts.notna().all(axis=1)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return number.where(valid)


class RangeResolver:
    """Place addresses in non-overlapping inclusive ranges with a binary search."""

    def __init__(self, lo: np.ndarray, hi: np.ndarray, province: list, city: list):
        order = np.argsort(lo)
        self.lo, self.hi = lo[order], hi[order]
        self.province = np.asarray(province, dtype=object)[order]
        self.city = np.asarray(city, dtype=object)[order]

    def locate(self, ips: pd.Series) -> pd.DataFrame:
        """``province, city`` per address (None when invalid or in no range)."""
        nums = ipv4_numbers(ips).to_numpy()
        idx = np.searchsorted(self.lo, np.nan_to_num(nums, nan=-1), side="right") - 1
        hit = (~np.isnan(nums)) & (idx >= 0)
        safe = np.clip(idx, 0, max(len(self.lo) - 1, 0))
        if len(self.lo):
            hit &= nums <= self.hi[safe]
        else:
            hit &= False
        province = np.where(hit, self.province[safe] if len(self.lo) else None, None)
        city = np.where(hit, self.city[safe] if len(self.lo) else None, None)
        return pd.DataFrame({"province": province, "city": city, "valid": ~np.isnan(nums)})

    def location(self, ips: pd.Series) -> pd.Series:
        """``province-city`` (a null city as ''); '' in no range; None for an invalid address."""
        found = self.locate(ips)
        province = pd.Series(found["province"], dtype="object")
        city = pd.Series(found["city"], dtype="object").fillna("")
        text = province.str.cat(city, sep="-").where(province.notna(), "")
        return text.where(found["valid"].to_numpy(), None).astype("object")


class HttpLocationClient:
    """Looks addresses up in a JSON location service, one request per distinct address of a batch.

    Up to ``requests`` requests of a task wait for their answers at the same time;
    the service sees that many times the number of running tasks at most.

    ``url_template`` holds ``{ip}`` (and any key the service needs, supplied by
    the caller); ``province_field`` and ``city_field`` name the reply's fields.
    An error, a timeout or a non-200 reply gives nulls, so the row passes
    unchanged.  ``opener`` defaults to ``urllib.request.urlopen``.
    """

    def __init__(self, url_template: str, timeout_s: float = 6.0, province_field: str = "province",
                 city_field: str = "city", opener=None, requests: int = 16):
        self.url_template = url_template
        self.timeout_s = timeout_s
        self.fields = (province_field, city_field)
        self.opener = opener or urllib.request.urlopen
        self.requests = requests

    def _one(self, ip) -> tuple:
        if ip is None:
            return None, None
        try:
            with self.opener(self.url_template.format(ip=urllib.parse.quote(str(ip).strip())),
                             timeout=self.timeout_s) as reply:
                if getattr(reply, "status", 200) != 200:
                    return None, None
                body = json.loads(reply.read().decode("utf-8"))
            return body.get(self.fields[0]), body.get(self.fields[1])
        except Exception:
            return None, None

    def locate(self, ips: pd.Series) -> pd.DataFrame:
        different = ips.drop_duplicates()
        with ThreadPoolExecutor(self.requests) as pool:
            answers = dict(zip(different, pool.map(self._one, different)))
        found = [answers[ip] for ip in ips]
        return pd.DataFrame({"province": [f[0] for f in found], "city": [f[1] for f in found]})


def range_resolver_factory(spark: SparkSession, ranges: DataFrame,
                           max_rows: int = DEFAULT_BROADCAST_ROWS) -> Callable[[], RangeResolver]:
    """A picklable factory of ``RangeResolver`` over a range table shipped once per executor.

    The table is shipped only after a bounded count proves it small.
    """
    ship_package(spark)
    if not has_at_most(ranges, max_rows):
        raise ValueError(f"range table exceeds {max_rows} rows; use operators.ranges.ip_range_enrich")
    from rillet.functions.ipv4 import ipv4_to_number
    rows = ranges.select(ipv4_to_number("start_ip", trim=False).alias("lo"),
                         ipv4_to_number("end_ip", trim=False).alias("hi"), "province", "city").toPandas()
    shipped = spark.sparkContext.broadcast(rows)

    def factory() -> RangeResolver:
        table = shipped.value.dropna(subset=["lo", "hi"])
        return RangeResolver(table["lo"].to_numpy(dtype="float64"), table["hi"].to_numpy(dtype="float64"),
                             table["province"].tolist(), table["city"].tolist())

    return factory


def register_ip_parser(spark: SparkSession, resolver_factory: Callable[[], object],
                       name: str = "ip_parser") -> None:
    """Register ``name(ip) -> string`` for SQL; the resolver needs a ``location(Series)`` method."""
    ship_package(spark)
    state: dict = {}

    @F.pandas_udf(T.StringType())
    def ip_parser(ips: pd.Series) -> pd.Series:
        if "resolver" not in state:
            state["resolver"] = resolver_factory()
        return state["resolver"].location(ips)

    spark.udf.register(name, ip_parser)


class RunningMean:
    """A mean that takes values in, gives them back and merges with other means.

    The sum is kept as a double and what rounding took from it, so partial means
    combine to the mean of one pass, and a retracted value leaves no trace.
    Infinite values are counted apart, since they can't be subtracted.
    """

    def __init__(self):
        self.total, self.count, self.above, self.below = (0.0, 0.0), 0, 0, 0

    def _change(self, parts: list[float], count: int, above: int, below: int) -> RunningMean:
        parts = [*self.total, *parts]
        total = math.fsum(parts)
        self.total = (total, math.fsum([*parts, -total]))
        self.count, self.above, self.below = self.count + count, self.above + above, self.below + below
        return self

    def _values(self, values: pd.Series | np.ndarray, sign: int) -> RunningMean:
        kept = values.dropna().to_numpy(dtype="float64") if isinstance(values, pd.Series) else values[~np.isnan(values)]
        return self._change((sign * kept[np.isfinite(kept)]).tolist(), sign * len(kept),
                            sign * int(np.isposinf(kept).sum()), sign * int(np.isneginf(kept).sum()))

    def add(self, values: pd.Series | np.ndarray) -> RunningMean:
        return self._values(values, 1)

    def retract(self, values: pd.Series | np.ndarray) -> RunningMean:
        """Take back values that were added before."""
        return self._values(values, -1)

    def merge(self, other: RunningMean) -> RunningMean:
        return self._change([*other.total], other.count, other.above, other.below)

    def state(self) -> list[float]:
        """All that ``from_state`` needs to make this mean again."""
        return [*self.total, float(self.count), float(self.above), float(self.below)]

    @classmethod
    def from_state(cls, state: list[float]) -> RunningMean:
        mean = cls()
        return mean._change([float(x) for x in state[:2]], *(int(x) for x in state[2:]))

    def value(self) -> float | None:
        """The mean; None without values."""
        if self.count == 0:
            return None
        if self.above or self.below:
            return math.nan if self.above and self.below else math.inf if self.above else -math.inf
        return self.total[0] / self.count


def register_avg_price(spark: SparkSession, name: str = "avg_price") -> None:
    """Register ``name(x double) -> double``: mean of non-null inputs, null when there are none.

    A group's values are all held by one task.  For large groups, ``name_part(x)``
    makes partial means of parts of a group, and ``name_merge(part)`` their mean.
    Groups are often a few values, so they come as Arrow arrays: making a pandas
    Series of each would take most of the time.
    """
    ship_package(spark)

    def mean_of(values: pa.Array) -> RunningMean:
        return RunningMean().add(np.asarray(values.drop_null(), dtype="float64"))

    def shown(mean: RunningMean) -> float | None:
        """The mean; null where infinite values leave none."""
        value = mean.value()
        return None if value is None or math.isnan(value) else value

    @F.arrow_udf(T.DoubleType())
    def avg_price(values: pa.Array) -> float | None:
        return shown(mean_of(values))

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def part(values: pa.Array) -> list[float]:
        return mean_of(values).state()

    @F.arrow_udf(T.DoubleType())
    def merge(parts: pa.Array) -> float | None:
        mean = RunningMean()
        for state in parts.to_pylist():
            mean.merge(RunningMean.from_state(state))
        return shown(mean)

    spark.udf.register(name, avg_price)
    spark.udf.register(f"{name}_part", part)
    spark.udf.register(f"{name}_merge", merge)


def map_with_resource(df: DataFrame, open_resource: Callable[[], object],
                      fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                      schema: str | T.StructType,
                      close_resource: Callable[[object], None] | None = None) -> DataFrame:
    """Apply ``fn(resource, batch)`` to every Arrow batch, with the resource opened once per task.

    ``close_resource`` runs when the task's input ends, even after an error.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            if close_resource is not None:
                close_resource(resource)

    return df.mapInPandas(run, schema)


def enrich_distinct(df: DataFrame, key: str, client_factory: Callable[[], object],
                    lookup: Callable[[object, pd.Series], pd.DataFrame], schema: str) -> DataFrame:
    """Call an external service once per distinct key value, then join the answers back.

    ``lookup(client, keys)`` returns a frame with the key and the answer columns
    described by ``schema`` (which must start with the key).  A failed call
    should return nulls; the row then passes unchanged.
    """
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()

    def answer(client, batch: pd.DataFrame) -> pd.DataFrame:
        return lookup(client, batch[key])

    answers = map_with_resource(keys, client_factory, answer, schema,
                                lambda c: getattr(c, "close", lambda: None)())
    return df.join(answers, key, "left")
