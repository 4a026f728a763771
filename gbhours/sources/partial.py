"""Loading tables from sources that leave out some columns.

A column that a source omits takes its declared default; a value that it
supplies stays as it is, also a NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gbhours.functions.billing import ntz
from gbhours.sources.tables import INVENTORY_FIELDS, INVENTORY_REQUIRED, ORG_FIELDS, ORG_REQUIRED


def _conformed(source: DataFrame, fields: Sequence, required: Sequence[str], defaults: dict[str, Column]) -> DataFrame:
    """``source`` with all declared columns in order; a required one without a default must be there."""
    missing = [name for name in required if name not in source.columns and name not in defaults]
    if missing:
        raise ValueError(f"a source omits required columns that have no default: {', '.join(missing)}")
    return source.select(*(
        (F.col(name) if name in source.columns else defaults.get(name, F.lit(None))).cast(dtype).alias(name)
        for name, dtype in fields
    ))


def _loaded(sources: Sequence[DataFrame], fields: Sequence, required: Sequence[str], defaults: dict[str, Column]) -> DataFrame:
    return reduce(DataFrame.unionByName, [_conformed(source, fields, required, defaults) for source in sources])


def _load_time(given: datetime | None) -> Column:
    return ntz(given or datetime.now(UTC).replace(tzinfo=None))


def load_organizations(sources: Sequence[DataFrame], load_time: datetime | None = None) -> DataFrame:
    """The organizations of all sources, every row kept; ``load_time`` (now, in UTC) is one value for the whole load."""
    defaults = {"created_at": _load_time(load_time), "billing_enabled": F.lit(False), "status": F.lit("active")}
    return _loaded(sources, ORG_FIELDS, ORG_REQUIRED, defaults)


def load_inventory(sources: Sequence[DataFrame], load_time: datetime | None = None) -> DataFrame:
    """The process inventory of all sources, like :func:`load_organizations`; one instance unless a source says more."""
    return _loaded(sources, INVENTORY_FIELDS, INVENTORY_REQUIRED, {"created_at": _load_time(load_time), "instances": F.lit(1)})
