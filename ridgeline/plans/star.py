"""The star schema over a set of raw tables, built lazily.

``Star`` wires the silver and gold jobs together so reports can ask for
``star.fact_sales`` or ``star.dim_products`` without repeating the plumbing.
Each attribute is a lazy DataFrame built on first use. Nothing is cached in
memory. Both dimensions are stored, and reports of one session share them for as
long as the files that they come from are the same.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ridgeline.operators.scratch import Scratch
from ridgeline.plans import gold, silver
from ridgeline.sources.raw import file_versions, raw_path, read_raw, spread


# Stored dimensions of this process.
_STORED: dict[tuple, DataFrame] = {}


class Star:
    """Silver tables, dimensions and fact derived from six raw tables."""

    def __init__(
        self,
        raw: Callable[[str], DataFrame],
        *,
        as_of: dt.date | None = None,
        loaded_at: dt.datetime | None = None,
        version: Callable[[Sequence[str]], str] | None = None,
    ) -> None:
        """``version`` names the present content of some raw tables. Without it,
        dimensions are built anew for each star."""
        self._raw = raw
        self._version = version
        self.as_of = as_of or silver.DEFAULT_AS_OF
        self.loaded_at = loaded_at or silver.DEFAULT_LOADED_AT

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, **kwargs) -> Star:
        """A star over the raw Parquet tables in ``source_dir``."""
        def scan(table: str) -> DataFrame:
            df = read_raw(spark, source_dir, table)
            # The sales lines are the one table large enough to need all cores.
            return spread(df) if table == "crm_sales_details" else df

        def version(tables: Sequence[str]) -> str:
            return " ".join(file_versions(spark, raw_path(source_dir, t)) for t in tables)

        return cls(scan, version=version, **kwargs)

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame], **kwargs) -> Star:
        """A star over raw DataFrames keyed by raw table name."""
        return cls(tables.__getitem__, **kwargs)

    def raw(self, table: str) -> DataFrame:
        return self._raw(table)

    @cached_property
    def customers(self) -> DataFrame:
        return silver.silver_customers(self.raw("crm_cst_info"))

    @cached_property
    def products(self) -> DataFrame:
        return silver.silver_products(self.raw("crm_prd_info"), self.loaded_at)

    @cached_property
    def sales(self) -> DataFrame:
        return silver.silver_sales(self.raw("crm_sales_details"))

    @cached_property
    def demographics(self) -> DataFrame:
        return silver.silver_demographics(self.raw("erp_cust_az12"), self.as_of)

    @cached_property
    def locations(self) -> DataFrame:
        return silver.silver_locations(self.raw("erp_loc_a101"))

    @cached_property
    def categories(self) -> DataFrame:
        return silver.silver_categories(self.raw("erp_px_cat_g1v2"))

    def _shared(self, build: Callable[[], DataFrame], tables: Sequence[str]) -> DataFrame:
        """What ``build`` gives, stored once per session and state of ``tables``."""
        if self._version is None:
            return build()
        spark = self.raw(tables[0]).sparkSession
        key = (spark.sparkContext.applicationId, build.__name__, self.as_of, self.loaded_at, self._version(tables))
        if key not in _STORED:
            _STORED[key] = Scratch(spark).store(build())
        return _STORED[key]

    @cached_property
    def dim_customers(self) -> DataFrame:
        def customers() -> DataFrame:
            return gold.dim_customers(self.customers, self.demographics, self.locations)

        return self._shared(customers, ("crm_cst_info", "erp_cust_az12", "erp_loc_a101"))

    @cached_property
    def dim_products(self) -> DataFrame:
        def products() -> DataFrame:
            return gold.dim_products(self.products, self.categories)

        return self._shared(products, ("crm_prd_info", "erp_px_cat_g1v2"))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.sales, self.dim_products, self.dim_customers)

    def fact_with(
        self, product_attrs: tuple[str, ...] = (), customer_attrs: tuple[str, ...] = ()
    ) -> DataFrame:
        """The fact with dimension columns attached by its own key lookups."""
        return gold.fact_sales(
            self.sales,
            self.dim_products,
            self.dim_customers,
            product_attrs=tuple(product_attrs),
            customer_attrs=tuple(customer_attrs),
        )
