"""Access to the raw and cleaned bank tables used by the reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from holdfast.operators.cleaning import clean_table, parse_join_date
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.pairing import SharedJoin, SubtotalSpec, join_subtotals
from holdfast.sources.tables import Source, scan_table


class JoinedTables(dict[str, DataFrame]):
    """A source of cleaned tables that shares one customer join across all subtotal specs."""

    def __init__(self, tables: Mapping[str, DataFrame], specs: Sequence[SubtotalSpec]):
        super().__init__(tables)
        customers, accounts = (
            clean_table(name, self[name]) for name in ("customerinfo", "churn")
        )
        self.join = SharedJoin(customers.drop("surname"), accounts, specs)


class Bank:
    """Lazily loads the tables of a source and exposes them in raw or cleaned form.

    Cleaning is an idempotent projection that Spark folds into the scan, so a report returns the
    same result on raw tables and on previously cleaned ones.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """Return a table as stored, without cleaning."""
        if name not in self._opened:
            self._opened[name] = scan_table(self._spark, self._source, name)
        return self._opened[name]

    def cleaned(self, name: str) -> DataFrame:
        """Return a table with its cleaning rules applied, if it has any."""
        return clean_table(name, self.raw(name))

    def lookup(self, name: str) -> DataFrame:
        """Return a cleaned lookup table, marked for broadcast if it is small enough."""
        return broadcast_if_small(self.cleaned(name))

    def customers_with(self, spec: SubtotalSpec, how: str = "inner") -> DataFrame:
        """Join customers to their account subtotals, reusing the shared join if available."""
        if isinstance(self._source, JoinedTables):
            shared_df = self._source.join.read(spec, how)
            if shared_df is not None:
                return shared_df
        return join_subtotals(self.customers, spec.of(self.accounts), how)

    @property
    def customers(self) -> DataFrame:
        """The cleaned ``customerinfo`` table: customer attributes and join dates."""
        return self.cleaned("customerinfo")

    @property
    def accounts(self) -> DataFrame:
        """The cleaned ``churn`` table: account holdings and churn status."""
        return self.cleaned("churn")

    @property
    def joining_dates(self) -> DataFrame:
        """One row per raw ``bank_doj`` value, parsed, with ``rows`` counting non-null customer ids.

        Aggregating first parses each distinct value once instead of once per row.
        """
        grouped_by_date = self.raw("customerinfo").groupBy("bank_doj")
        return parse_join_date(grouped_by_date.agg(count("customer_id").alias("rows")))
