"""Feature roles and parsing rules for input columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorthouse.functions.literals import name_sql, text_sql
from sorthouse.functions.text import number, encode_token


@dataclass(frozen=True)
class FieldRoles:
    """The input columns used as features, grouped by feature type.

    ``flags`` and ``ordinals`` map a column to its tokens, ordered by encoded value. In categorical
    columns, both null and the literal ``missing_level`` string map to that level.
    """

    flags: Mapping[str, Sequence[str]] = field(default_factory=dict)
    ordinals: Mapping[str, Sequence[str]] = field(default_factory=dict)
    categories: Sequence[str] = field(default_factory=list)
    numerics: Sequence[str] = field(default_factory=list)
    missing_level: str = "Missing"

    @property
    def fields(self) -> list[str]:
        return [*self.flags, *self.ordinals, *self.categories, *self.numerics]

    @classmethod
    def union(cls, all_roles: Sequence[FieldRoles]) -> FieldRoles:
        """Merge the roles of several models. Shared fields must be parsed the same way."""
        merged = cls(
            flags={name: tokens for r in all_roles for name, tokens in r.flags.items()},
            ordinals={
                name: tokens for r in all_roles for name, tokens in r.ordinals.items()
            },
            categories=list(
                dict.fromkeys(name for r in all_roles for name in r.categories)
            ),
            numerics=list(
                dict.fromkeys(name for r in all_roles for name in r.numerics)
            ),
            missing_level=next(
                (r.missing_level for r in all_roles if r.categories), "Missing"
            ),
        )
        for roles in all_roles:
            if conflicts := [
                f for f in roles.fields if roles._reading(f) != merged._reading(f)
            ]:
                raise ValueError(
                    f"The models read the fields {conflicts} in different ways."
                )
        return merged

    def _reading(self, name: str) -> str | list[str] | None:
        """Return a field's parsing config: its missing level, its tokens, or None if numeric."""
        if name in self.categories:
            return self.missing_level
        return (
            None
            if name in self.numerics
            else list({**self.flags, **self.ordinals}[name])
        )

    def among(self, columns: Collection[str]) -> FieldRoles:
        """Return a copy restricted to the given columns."""
        return replace(
            self,
            flags={
                name: tokens for name, tokens in self.flags.items() if name in columns
            },
            ordinals={
                name: tokens
                for name, tokens in self.ordinals.items()
                if name in columns
            },
            categories=[name for name in self.categories if name in columns],
            numerics=[name for name in self.numerics if name in columns],
        )

    def parsed(self, name: str) -> Column:
        """Parse a field to a level, number or token code. Invalid numbers and tokens are null."""
        text = F.expr(f"CAST({name_sql(name)} AS STRING)")
        if name in self.categories:
            return F.coalesce(text, F.lit(self.missing_level))
        if name in self.numerics:
            return number(text)
        return encode_token(text, self._reading(name))


# The customer fields and their vocabularies.
CUSTOMER_ROLES = FieldRoles(
    flags={
        "gender": ["female", "male"],
        "ever_married": ["no", "yes"],
        "graduated": ["no", "yes"],
    },
    ordinals={"spending_score": ["low", "average", "high"]},
    categories=["profession", "var_1"],
    numerics=["age", "work_experience", "family_size"],
)
TARGET = "segmentation"

# The same fields as they appear in CSV headers and JSON keys. Column names are lowercase.
CUSTOMER_HEADERS = (
    "Gender",
    "Ever_Married",
    "Age",
    "Graduated",
    "Profession",
    "Work_Experience",
    "Spending_Score",
    "Family_Size",
    "Var_1",
)
TARGET_HEADER = "Segmentation"


def parse_fields(df: DataFrame, roles: FieldRoles) -> DataFrame:
    """Replace each ``roles`` field present in ``df`` with its parsed value."""
    present_roles = roles.among(df.columns)
    return df.withColumns(
        {name: present_roles.parsed(name) for name in present_roles.fields}
    )


def unpivot_fields(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given fields into (``field``, ``raw_value``) rows."""
    stack_args = ", ".join(
        f"{text_sql(name)}, CAST({name_sql(name)} AS STRING)" for name in fields
    )
    return df.select(
        *by, F.expr(f"stack({len(fields)}, {stack_args}) AS (field, raw_value)")
    )


def value_counts(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` for each ``field`` and ``raw_value`` in a single scan.

    Statistics are derived from this table: partial aggregation collapses frequent values before
    the shuffle, and each distinct string is parsed only once.
    """
    unpivoted = unpivot_fields(df, fields, by)
    return unpivoted.groupBy(*by, "field", "raw_value").agg(
        F.count("*").alias("row_count")
    )
