"""Quality checks for instruments that report a spectrum or a profile in ``beam``.

These are generic versions of the standard checks for each instrument type. When a calibration is
in effect, its gains and offsets are applied and its limits override the defaults.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_size,
    coalesce,
    col,
    exists,
    expr,
    get,
    lead,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from moorline.functions import names
from moorline.functions.columns import evaluate_once, case_when, is_true
from moorline.functions.readings import (
    FAILED,
    NOT_EVALUATED,
    PASSED,
    SUSPECT,
    UNUSABLE,
    nullify_invalid,
)
from moorline.functions.times import sensor_timestamp
from moorline.operators.calculations import (
    RANGE_TEST,
    SPIKE_TEST,
    Calculation,
    Calculations,
)
from moorline.operators.ordering import (
    along,
    previous_non_null,
    get_series_sort_columns,
)

# Frame type codes for spectrometers that periodically close a shutter to measure dark noise.
LIGHT_FRAMES = ("LIT", "SLB", "SLF")
DARK_FRAMES = ("DRK", "SDB", "SDF")
# The instrument families that each test applies to.
INSTRUMENT_FAMILIES = {
    "dark_signal": ["NUTNR"],
    "negative_values": ["OPTAA", "SPKIR"],
    "roughness": ["OPTAA"],
    "good_bins": ["ADCP", "HYDBB"],
}


def with_calibration(rows: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Add the instrument's latest ``calibration`` as of each reading, or null if there is none.

    Ties on ``valid_from`` are resolved in favour of the highest ``calibration_id``.
    """
    window = Window.partitionBy("reference_designator").orderBy(
        "valid_from", "calibration_id"
    )
    periods = calibrations.dropna(subset="valid_from").select(
        "reference_designator",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
        struct("gains", "offsets", "limits.*").alias("calibration"),
    )
    reading_time = sensor_timestamp()
    join_condition = (
        (names.designator_prefix() == col("reference_designator"))
        & (col("valid_from") <= reading_time)
        & ~is_true(col("valid_to") <= reading_time)
    )
    return rows.join(periods, join_condition, "left").select(
        *rows.columns, "calibration"
    )


def _has_usable_value() -> Column:
    return is_true(exists("beam", lambda value: nullify_invalid(value).isNotNull()))


def _calibrate_spectra(rows: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Build each reading's ``spectrum`` with invalid values nulled, or null if all are invalid.

    A calibration is applied only if it has a gain and an offset for every element.
    """
    gains = col("calibration.gains")
    offsets = col("calibration.offsets")
    length = array_size("beam")
    sizes_match = (array_size(gains) == length) & (array_size(offsets) == length)
    scaled = transform(
        "beam",
        lambda raw, i: nullify_invalid(raw) * nullify_invalid(gains[i])
        + nullify_invalid(offsets[i]),
    )
    spectrum = when(sizes_match, scaled).otherwise(
        transform("beam", lambda raw: nullify_invalid(raw))
    )
    has_value = _has_usable_value()
    return rows.select(
        "table_name",
        *get_series_sort_columns(rows),
        *extra_columns,
        when(has_value, spectrum).alias("spectrum"),
    )


def _calibration_limit(name: str, default: float | None = None) -> Column:
    return coalesce(nullify_invalid(f"calibration.{name}"), lit(default)).alias(name)


def _array_mean(values: Column) -> Column:
    def compute_mean(non_null: Column) -> Column:
        return try_divide(
            aggregate(non_null, lit(0.0), lambda acc, x: acc + x), size(non_null)
        )

    return evaluate_once(array_compact(values), compute_mean)


def _flag_spectra(
    spectra: DataFrame, measure: Column, fails: str, suspect: str
) -> DataFrame:
    flag = case_when(
        (col("spectrum").isNull(), UNUSABLE),
        (col("measure").isNull(), NOT_EVALUATED),
        (expr(fails), FAILED),
        (expr(suspect), SUSPECT),
        otherwise=PASSED,
    )
    return spectra.withColumn("measure", measure).withColumn("flag", flag)


def dark_signal_test(
    min_signal: float = 0.0, max_dark_age_hours: float = 6.0
) -> Calculation:
    """Flag light frames by their mean signal after subtracting the latest dark frame.

    A frame with no signal fails, as this indicates a dead lamp or a blocked window. Dark noise
    drifts with temperature, so a frame is suspect if its dark frame is stale or above ``max_dark``.
    """

    def is_dark() -> Column:
        return col("frame_type").isin(*DARK_FRAMES) & _has_usable_value()

    def flag_light_frames(rows: DataFrame) -> DataFrame:
        is_light = col("frame_type").isin(*LIGHT_FRAMES)
        frames = _calibrate_spectra(
            rows.filter(is_light | is_dark()),
            "frame_type",
            _calibration_limit("max_dark"),
        )
        previous_dark = previous_non_null(when(~is_light, struct("time_s", "spectrum")))
        corrected = zip_with(
            "spectrum", "dark.spectrum", lambda light, dark: light - dark
        )
        return _flag_spectra(
            along(
                frames,
                ["table_name"],
                get_series_sort_columns(rows),
                dark=previous_dark,
            )
            .filter(is_light)
            .withColumns(
                {"corrected": corrected, "noise": _array_mean(col("dark.spectrum"))}
            ),
            _array_mean(col("corrected")),
            fails=f"measure <= {min_signal}",
            suspect=f"time_s - dark.time_s > {max_dark_age_hours * 3600} OR noise > max_dark",
        )

    return Calculation(flag_light_frames, before=1, is_neighbour=is_dark)


def negative_values_test(
    rows: DataFrame, noise: float = 0.005, failing_share: float = 0.25
) -> DataFrame:
    """Flag absorption or irradiance spectra by the fraction of values below ``-noise``.

    A spectrum is suspect if the number of such values exceeds ``max_negative``.
    """
    negative_mask = transform("spectrum", lambda value: (value < -noise).cast("double"))
    suspect_condition = (
        f"size(filter(spectrum, value -> value < {-noise}D)) > max_negative"
    )
    spectra = _calibrate_spectra(rows, _calibration_limit("max_negative", 0))
    return _flag_spectra(
        spectra,
        _array_mean(negative_mask),
        f"measure >= {failing_share}",
        suspect_condition,
    )


def roughness_test(
    rows: DataFrame, suspect: float = 0.5, failing: float = 1.0
) -> DataFrame:
    """Flag spectra by their largest spike relative to mean magnitude; bubbles cause spikes."""
    spectrum = col("spectrum")

    def measure_spike(value: Column, index: Column) -> Column:
        return F.abs(value - (get(spectrum, index - 1) + get(spectrum, index + 1)) / 2)

    mean_magnitude = _array_mean(transform(spectrum, lambda value: F.abs(value)))
    measure = try_divide(array_max(transform(spectrum, measure_spike)), mean_magnitude)
    spectra = _calibrate_spectra(rows, _calibration_limit("max_roughness", suspect))
    return _flag_spectra(
        spectra, measure, f"measure > {failing}", "measure > max_roughness"
    )


def good_bins_test(
    rows: DataFrame, suspect: float = 0.75, failing: float = 0.5
) -> DataFrame:
    """Flag current profiles and acoustic spectra by the fraction of bins with a valid value."""
    valid_fraction = try_divide(
        array_size(array_compact("spectrum")), array_size("spectrum")
    )
    spectra = _calibrate_spectra(rows, _calibration_limit("min_good_share", suspect))
    return _flag_spectra(
        spectra, valid_fraction, f"measure < {failing}", "measure < min_good_share"
    )


def _build_family_filter(*families: str) -> str:
    designator = f"left(table_name, {names.DESIGNATOR_LENGTH})"
    return " OR ".join(f"contains({designator}, '{family}')" for family in families)


def instrument_tests(calibrations: DataFrame) -> Calculations:
    """Return the four spectral tests, each restricted to its applicable instrument families."""

    def bind_calibrations(test: Calculation) -> Calculation:
        return replace(
            test, flag=lambda rows: test.flag(with_calibration(rows, calibrations))
        )

    tests = Calculations()
    for name, test in (
        ("dark_signal", dark_signal_test()),
        ("negative_values", Calculation(negative_values_test)),
        ("roughness", Calculation(roughness_test)),
        ("good_bins", Calculation(good_bins_test)),
    ):
        tests = tests.register(
            name,
            bind_calibrations(test),
            where=_build_family_filter(*INSTRUMENT_FAMILIES[name]),
        )
    return tests


def standard_tests(calibrations: DataFrame) -> Calculations:
    """Return the default tests for a harvest: the range, spike and instrument tests."""
    return RANGE_TEST + SPIKE_TEST + instrument_tests(calibrations)
