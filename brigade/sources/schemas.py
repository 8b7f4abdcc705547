"""Declared schemas of the workforce and food-delivery tables.

Each table is declared once: its typed columns, the declared text limits, its primary key
(the first column, where there is one) and its foreign keys. Loading, constraint checks and
typed writes all read from this one registry, so a table's contract lives in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    """A column of a child table that must match a key of a parent table (NULL passes)."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSchema:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str | None
    limits: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def struct(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(
                    name,
                    dtype,
                    nullable=(name != self.key),
                    metadata={"max_length": self.limits[name]} if name in self.limits else {},
                )
                for name, dtype in self.columns
            ]
        )

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    def with_limit(self, column: str, limit: int) -> "TableSchema":
        """The same table with one text column's declared limit changed (a widening ALTER)."""
        return TableSchema(
            self.name, self.columns, self.key, {**self.limits, column: limit}, self.foreign_keys
        )


INT = T.IntegerType()
LONG = T.LongType()
STR = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()

REGIONS = TableSchema(
    "regions", (("region_id", INT), ("region_name", STR)), "region_id", {"region_name": 50}
)
COUNTRIES = TableSchema(
    "countries",
    (("country_id", STR), ("country_name", STR), ("region_id", INT)),
    "country_id",
    {"country_id": 10, "country_name": 100},
    (ForeignKey("region_id", "regions", "region_id"),),
)
LOCATIONS = TableSchema(
    "locations",
    (
        ("location_id", LONG),
        ("street_address", STR),
        ("postal_code", STR),
        ("city", STR),
        ("state_province", STR),
        ("country_id", STR),
    ),
    "location_id",
    {"street_address": 100, "postal_code": 50, "city": 50, "state_province": 50, "country_id": 50},
    (ForeignKey("country_id", "countries", "country_id"),),
)
DEPARTMENTS = TableSchema(
    "departments",
    (("department_id", LONG), ("department_name", STR), ("location_id", LONG)),
    "department_id",
    {"department_name": 50},
    (ForeignKey("location_id", "locations", "location_id"),),
)
JOBS = TableSchema(
    "jobs",
    (("job_id", INT), ("job_title", STR), ("min_salary", INT), ("max_salary", INT)),
    "job_id",
    {"job_title": 50},
)
EMPLOYEES = TableSchema(
    "employees",
    (
        ("employee_id", LONG),
        ("first_name", STR),
        ("last_name", STR),
        ("email", STR),
        ("phone_number", STR),
        ("hire_date", TS),
        ("job_id", INT),
        ("salary", INT),
        ("manager_id", LONG),
        ("department_id", LONG),
    ),
    "employee_id",
    {"first_name": 100, "last_name": 100, "email": 100, "phone_number": 50},
    (
        ForeignKey("job_id", "jobs", "job_id"),
        ForeignKey("department_id", "departments", "department_id"),
        ForeignKey("manager_id", "employees", "employee_id"),
    ),
)

PIZZA_TOPPINGS = TableSchema(
    "pizza_toppings", (("topping_id", INT), ("topping_name", STR)), "topping_id"
)
PIZZA_NAMES = TableSchema("pizza_names", (("pizza_id", INT), ("pizza_name", STR)), "pizza_id")
PIZZA_RECIPES = TableSchema("pizza_recipes", (("pizza_id", INT), ("toppings", STR)), "pizza_id")
RUNNERS = TableSchema("runners", (("runner_id", LONG), ("registration_date", DATE)), "runner_id")
RUNNER_ORDERS = TableSchema(
    "runner_orders",
    (
        ("order_id", LONG),
        ("runner_id", LONG),
        ("pickup_time", STR),
        ("distance", STR),
        ("duration", STR),
        ("cancellation", STR),
    ),
    "order_id",
    {"pickup_time": 19, "distance": 7, "duration": 10, "cancellation": 23},
    (ForeignKey("runner_id", "runners", "runner_id"),),
)
CUSTOMER_ORDERS = TableSchema(
    "customer_orders",
    (
        ("order_id", LONG),
        ("customer_id", LONG),
        ("pizza_id", INT),
        ("exclusions", STR),
        ("extras", STR),
        ("order_time", TS),
    ),
    None,
    {"exclusions": 4, "extras": 4},
    (
        ForeignKey("order_id", "runner_orders", "order_id"),
        ForeignKey("pizza_id", "pizza_names", "pizza_id"),
        ForeignKey("pizza_id", "pizza_recipes", "pizza_id"),
    ),
)

# What arrives after a load: statuses and items in order of arrival, in the same raw text.
STATUS_FEED = TableSchema(
    "status_feed",
    (("status_id", LONG), ("order_id", LONG), ("reported_at", TS), *RUNNER_ORDERS.columns[1:]),
    "status_id",
)
ITEM_FEED = TableSchema(
    "item_feed", (("item_id", LONG), ("arrived_at", TS), *CUSTOMER_ORDERS.columns), "item_id"
)

# Parents come before children, so a typed load can write them in this order.
WORKFORCE_TABLES: tuple[TableSchema, ...] = (
    REGIONS,
    COUNTRIES,
    LOCATIONS,
    DEPARTMENTS,
    JOBS,
    EMPLOYEES,
)
DELIVERY_TABLES: tuple[TableSchema, ...] = (
    PIZZA_TOPPINGS,
    PIZZA_NAMES,
    PIZZA_RECIPES,
    RUNNERS,
    RUNNER_ORDERS,
    CUSTOMER_ORDERS,
)
SCHEMAS: dict[str, TableSchema] = {
    s.name: s for s in (*WORKFORCE_TABLES, *DELIVERY_TABLES, STATUS_FEED, ITEM_FEED)
}

# The cleaned, typed form of runner_orders produced by the cleaning job.
CLEAN_RUNNER_ORDERS = T.StructType(
    [
        T.StructField("order_id", LONG, False),
        T.StructField("runner_id", LONG),
        T.StructField("pickup_time", TS),
        T.StructField("distance", T.DecimalType(10, 2)),
        T.StructField("duration", INT),
        T.StructField("cancellation", STR),
    ]
)
