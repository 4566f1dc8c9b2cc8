"""Quality calculations, and the registry that says which of them run on which stream.

A calculation is a function from readings to readings with a ``flag`` and, optionally, the
``measure`` that the flag rests on. It gets the readings of all its streams at once, each with the
limits from the stream's row in the calculations sheet.

A plain function must judge each reading by itself. One that looks at other readings is wrapped in a
``Calculation`` that says how many, so that every job can give it those, or else refuse it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import compress

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from moorline.functions import readings
from moorline.functions.columns import case_when, floor_div
from moorline.functions.times import has_valid_time
from moorline.operators.lookups import join_lookup
from moorline.operators.ordering import (
    along,
    next_non_null,
    position,
    previous_non_null,
    get_series_sort_columns,
)
from moorline.session import run_concurrently, union_all

FlagFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Calculation:
    """A flagging function that needs up to ``before`` and ``after`` neighbours of a reading.

    If ``is_neighbour`` is given, only readings that meet it count, however far away they are. The
    flag of any other reading must then not depend on later ones.
    """

    flag: FlagFunction
    before: int = 0
    after: int = 0
    is_neighbour: Callable[[], Column] | None = None

    @property
    def reach(self) -> int:
        """How many neighbours it needs in all."""
        return self.before + self.after


@dataclass(frozen=True)
class _Registration:
    name: str
    calculation: Calculation
    streams: tuple[str, ...] | None
    where: str

    def applies(self) -> Column:
        if self.streams is None:
            return expr(self.where)
        return expr(self.where) & col("table_name").isin(list(self.streams))


@dataclass(frozen=True)
class Calculations:
    """A set of named calculations. Registering gives a new set, so a shared one never changes."""

    _registered: tuple[_Registration, ...] = ()

    def register(
        self,
        name: str,
        calculation: Calculation | FlagFunction,
        *,
        streams: Sequence[str] | None = None,
        where: str = "true",
    ) -> "Calculations":
        """Add a calculation for the named ``streams`` (default: all).

        ``where`` is an SQL condition on a stream's ``table_name`` and limits.
        """
        if not isinstance(calculation, Calculation):
            calculation = Calculation(calculation)
        added = _Registration(
            name, calculation, None if streams is None else tuple(streams), where
        )
        return Calculations((*self._registered, added))

    def __add__(self, other: "Calculations") -> "Calculations":
        return Calculations((*self._registered, *other._registered))

    def needing_neighbours(self) -> list[str]:
        """The names of the calculations that can't judge a reading by itself."""
        return [entry.name for entry in self._with_neighbours()]

    def without_neighbours(self) -> "Calculations":
        """The calculations that can."""
        alone = tuple(
            entry for entry in self._registered if not entry.calculation.reach
        )
        return replace(self, _registered=alone)

    def applying_to(self, streams: DataFrame) -> "Calculations":
        """The first calculation, and those others that any of the given streams would get."""
        first, *others = self._registered
        used = (
            streams.agg(*[F.max(entry.applies()) for entry in others]).first()
            if others
            else ()
        )
        return Calculations((first, *compress(others, used)))

    def context(self) -> Column:
        """Which neighbours the calculations of a stream need, as text; empty if none."""
        needs = [
            when(entry.applies(), f"{entry.name}:{entry.calculation.reach}")
            for entry in self._with_neighbours()
        ]
        return concat_ws(",", *needs)

    def run(self, rows: DataFrame, limits: DataFrame) -> DataFrame:
        """One row per ``calculation`` and reading with a valid time of a stream in ``limits``."""
        return self.run_on(
            join_lookup(rows.where(has_valid_time()), limits, ["table_name"])
        )

    def run_on(self, rows: DataFrame) -> DataFrame:
        """Like ``run``, for readings with a valid time that already carry their limits."""
        if not self._registered:
            raise ValueError("no calculation is registered")

        def flags_of(entry: _Registration) -> DataFrame:
            flagged = entry.calculation.flag(rows.where(entry.applies()))
            measure = col("measure") if "measure" in flagged.columns else lit(None)
            return flagged.select(
                "table_name",
                *get_series_sort_columns(rows),
                lit(entry.name).alias("calculation"),
                col("flag").cast("int"),
                measure.cast("double").alias("measure"),
            )

        # A calculation may run jobs of its own while it is built, as ``along`` does.
        steps = [partial(flags_of, entry) for entry in self._registered]
        return union_all(run_concurrently(rows.sparkSession, *steps))

    def tails(self, rows: DataFrame) -> DataFrame:
        """Per ``calculation``, the last readings that it will need again when a series goes on.

        Those that still lack a later neighbour are marked ``is_provisional``. Each task passes on
        only its own last few, so a large stream is never gathered.
        """
        order = get_series_sort_columns(rows)
        backwards = Window.partitionBy("table_name").orderBy(*map(desc, order))
        from_end = row_number().over(backwards)

        def tail(name: str, calculation: Calculation, chosen: Column) -> DataFrame:
            if calculation.is_neighbour:
                chosen &= calculation.is_neighbour()
            ranked = rows.where(chosen).select(
                "table_name", *order, from_end.alias("from_end")
            )
            return ranked.where(col("from_end") <= calculation.reach).select(
                "table_name",
                *order,
                lit(name).alias("calculation"),
                (col("from_end") <= calculation.after).alias("is_provisional"),
            )

        entries = self._with_neighbours() or self._registered[:1]
        return union_all(
            tail(entry.name, entry.calculation, entry.applies()) for entry in entries
        )

    def _with_neighbours(self) -> list[_Registration]:
        return [entry for entry in self._registered if entry.calculation.reach]


def range_test(rows: DataFrame, variable: str = "temperature") -> DataFrame:
    """Fail values outside the stream's ``low`` and ``high``."""
    return rows.withColumn("flag", readings.range_flag(variable, "low", "high"))


def spike_test(variable: str = "temperature", tolerance: float = 1e-9) -> Calculation:
    """Fail values further than ``spike`` from the mean of their nearest usable neighbours."""

    def flag(rows: DataFrame) -> DataFrame:
        order = get_series_sort_columns(rows)
        value = col("value")
        measure = col("measure")
        usable = readings.nullify_invalid(variable).alias("value")
        sides = {"before": previous_non_null(value), "after": next_non_null(value)}
        verdict = case_when(
            (value.isNull(), readings.UNUSABLE),
            (measure.isNull(), readings.NOT_EVALUATED),
            (measure > col("spike") + tolerance, readings.FAILED),
            otherwise=readings.PASSED,
        )
        return (
            rows.select("table_name", *order, "spike", usable)
            .transform(along, ["table_name"], order, **sides)
            .withColumn("measure", F.abs(value - (col("before") + col("after")) / 2))
            .withColumn("flag", verdict)
        )

    return Calculation(
        flag, 1, 1, is_neighbour=lambda: readings.nullify_invalid(variable).isNotNull()
    )


def pandas_calculation(
    flag_block: Callable[[pd.DataFrame], pd.Series],
    *,
    before: int,
    after: int,
    block_rows: int = 100_000,
) -> Calculation:
    """A calculation from a pandas function that returns one flag per row.

    The function sees consecutive readings of one stream, in order, and may look ``before`` rows
    back and ``after`` rows ahead. A long series comes in blocks that overlap by that much, and the
    flags of the overlap are dropped, so ``block_rows`` never changes a flag.
    """

    def flag(rows: DataFrame) -> DataFrame:
        order = get_series_sort_columns(rows)
        identity = rows.select("table_name", *order).schema

        def run_block(block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values("_position", ignore_index=True)
            flags = flag_block(block.drop(columns=["_position", "_block"]))
            is_own = block["_position"] // block_rows == block["_block"]
            return block[identity.names].assign(flag=flags)[is_own]

        first, last = (
            floor_div(col("_position") + n, block_rows) for n in (-after, before)
        )
        return (
            along(rows, ["table_name"], order, _position=position())
            .withColumn("_block", explode(sequence(first, last)))
            .groupBy("table_name", "_block")
            .applyInPandas(
                run_block, StructType([*identity, StructField("flag", IntegerType())])
            )
        )

    return Calculation(flag, before, after)


RANGE_TEST = Calculations().register("range", range_test)
SPIKE_TEST = Calculations().register("spike", spike_test(), where="spike IS NOT NULL")
