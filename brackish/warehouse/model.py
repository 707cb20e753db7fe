"""Warehouse snowflake schema: a measurement fact table with eleven dimensions, plus indicators and alerts.

waterbody <- station <- location <- deployment <- measurement -> sensor -> model
               ^           ^            |           |    |   |
             lease         |         mooring   variable depth unit
                           |                                   ^
                           +--------- indicant, alert ---------+
"""

from brackish.operators.integrity import TableKeys

KEYS = {
    "waterbody": TableKeys("wb_id"),
    "mooring": TableKeys("mo_id"),
    "model": TableKeys("m_id"),
    "variable": TableKeys("var_id"),
    "unit": TableKeys("u_id"),
    "depth": TableKeys("dpt_id"),
    "station": TableKeys("st_id", {"wb_id_fk": "waterbody"}),
    "location": TableKeys("lc_id", {"st_id_fk": "station"}),
    "deployment": TableKeys("dpl_id", {"lc_id_fk": "location", "mo_id_fk": "mooring"}),
    "lease": TableKeys("ls_id", {"st_id_fk": "station"}),
    "sensor": TableKeys("sns_id", {"m_id_fk": "model"}),
    "measurement": TableKeys(
        "mes_id",
        {
            "dpl_id_fk": "deployment",
            "sns_id_fk": "sensor",
            "var_id_fk": "variable",
            "u_id_fk": "unit",
            "dpt_id_fk": "depth",
        },
    ),
    "indicant": TableKeys("ind_id", {"lc_id_fk": "location", "u_id_fk": "unit"}),
    "alert": TableKeys("ind_id", {"lc_id_fk": "location", "u_id_fk": "unit"}),
}

STATION_KEY = ("wb_name", "st_name")
LOCATION = (*STATION_KEY, "lc_latitude", "lc_longitude")
PERIOD_COLUMNS = ("dpl_start_date", "dpl_end_date")
DEPLOYMENT_KEY = (*LOCATION, "mo_type", *PERIOD_COLUMNS)

# Natural keys of the dimensions that use surrogate keys. Each includes its parents' natural keys, since station names
# and coordinates aren't globally unique. Leases and sensors use their lease and serial numbers as primary keys instead.
NATURAL_KEYS = {
    "waterbody": ("wb_name",),
    "mooring": ("mo_type",),
    "model": ("m_name",),
    "variable": ("var_name",),
    "unit": ("u_name",),
    "depth": ("dpt_value_mt",),
    "station": STATION_KEY,
    "location": LOCATION,
    "deployment": DEPLOYMENT_KEY,
}

VALUE_DIMENSIONS = tuple(name for name in NATURAL_KEYS if not KEYS[name].foreign)
DIMENSIONS = (*NATURAL_KEYS, "lease", "sensor")
CORE_TABLES = (*DIMENSIONS, "measurement")
FLAG_TABLES = ("indicant", "alert")

# A reading is loaded as a measurement only if all of its dimension lookup columns are non-null.
MEASUREMENT_REQUIRED_COLUMNS = (*DEPLOYMENT_KEY, "var_name", "u_name", "dpt_value_mt")

WIDE_COLUMNS = (
    *DEPLOYMENT_KEY,
    "sns_id",
    "m_name",
    "dpt_value_mt",
    "var_name",
    "u_name",
    "mes_value",
    "mes_timestamp",
)


def get_parent_key_columns(dimension: str) -> tuple[str, ...]:
    """Return the natural key columns used to look up a dimension's parents."""
    return tuple(
        column
        for parent in KEYS[dimension].foreign.values()
        for column in NATURAL_KEYS[parent]
    )


def get_own_key_columns(dimension: str) -> tuple[str, ...]:
    """Return the natural key columns stored in the dimension table itself."""
    return tuple(
        column
        for column in NATURAL_KEYS.get(dimension, ())
        if column not in get_parent_key_columns(dimension)
    )
