"""Chart specifications as column expressions, so that Spark renders the JSON on the executors."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    concat_ws,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

PLOT_TYPES = ("bar", "line", "pie")

# The fields a chart host needs to render each chart type.
REQUIRED_FIELDS = {
    "bar": ("data", "xKey", "series"),
    "line": ("data", "xKey", "series"),
    "pie": ("data", "xKey", "series"),
    "table": ("data",),
    "metric": ("value",),
}


@dataclass(frozen=True)
class Series:
    """A data field to plot, with its display label and color."""

    key: str
    label: str
    color: str


# Standard labels and colors for the two series in sales charts.
REVENUE = Series("revenue", "Revenue ($)", "#3b82f6")
ORDERS = Series("orders", "Orders", "#10b981")


def collect_points(
    order_by: Sequence[Column | str], *fields: str, where: Column | None = None
) -> Column:
    """Aggregate a group's ``fields`` into an array of data points, ascending by ``order_by``.

    A chart is stored as a single value, so the input should be pre-aggregated to one row per point.
    """
    entry = struct(*order_by, struct(*fields).alias("point"))
    return sort_array(collect_list(entry if where is None else when(where, entry)))[
        "point"
    ]


def metric(value: Column, **options: Column | str) -> Column:
    """Build a single-value chart; ``title``, ``subtitle``, ``unit`` and ``label`` are optional."""
    return _build_chart_json(type="metric", **options, value=value)


def build_plot(
    chart_type: str,
    data: Column,
    x_key: str,
    series: Sequence[Series],
    **options: Column | str,
) -> Column:
    """Build a bar, line or pie chart; ``title`` and ``subtitle`` are optional."""
    if chart_type not in PLOT_TYPES:
        raise ValueError(f"chart_type must be one of {PLOT_TYPES}, not {chart_type!r}")
    series_specs = array(*[_struct(**asdict(spec)) for spec in series])
    return _build_chart_json(
        type=chart_type, **options, data=data, xKey=x_key, series=series_specs
    )


def table(data: Column, **options: Column | str | list[str]) -> Column:
    """Build a table chart; ``title``, ``subtitle`` and ``columns`` are optional."""
    return _build_chart_json(type="table", **options, data=data)


def build_dashboard(*charts: Column) -> Column:
    """Combine the charts, in order, into one ``{"charts": [...]}`` document."""
    return concat(lit('{"charts":['), concat_ws(",", *charts), lit("]}"))


def _struct(**fields: Column | str | list[str]) -> Column:
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def _build_chart_json(**fields: Column | str | list[str]) -> Column:
    return to_json(_struct(**fields), {"ignoreNullFields": "false"})
