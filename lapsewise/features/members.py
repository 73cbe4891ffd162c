"""Member attributes: tenure, numeric encoding, and upserts from new releases."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, get, lit, max_by, struct, when

from lapsewise.functions.arrays import to_double_array, one_hot
from lapsewise.functions.columns import flag, alias_columns
from lapsewise.functions.dates import days_between
from lapsewise.functions.numbers import or_zero
from lapsewise.operators.reshape import parse_date_columns
from lapsewise.operators.scaling import fit_categories, fit_moments, z_score
from lapsewise.periods import AS_OF
from lapsewise.sources.schemas import MEMBERS

ATTRIBUTES = tuple(MEMBERS.names[1:])
MEMBER_FEATURES = ("city", "bd", "gender", "registered_via", "register_days")
KNOWN_GENDERS = ("male", "female")

_SCALAR_FEATURES = ("bd_scaled", "gender_male", "gender_unknown", "reg_days_scaled")
_ONE_HOT_COLUMNS = ("registered_via", "city")


def tenure(as_of: date) -> Column:
    """Return the days from registration to ``as_of``; negative for later registrations."""
    return days_between("registration_init_time", lit(as_of))


def member_features(
    members: DataFrame, labels: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Join labels to members, fill missing gender with ``Unknown`` and add ``register_days``."""
    gender = when(col("gender") != "", col("gender")).otherwise("Unknown")
    labelled = parse_date_columns(
        labels.join(members, "msno"), "registration_init_time"
    )
    return labelled.withColumns({"gender": gender, "register_days": tenure(as_of)})


@dataclass(frozen=True)
class MemberMatrix:
    """Encoded member features. ``codes`` lists the categories of each ``_flags`` array in order."""

    table: DataFrame
    codes: dict[str, list[int]]

    def _flags(self) -> dict[str, Column]:
        return {
            f"{attribute}_{code}": get(f"{attribute}_flags", index)
            for attribute, codes in self.codes.items()
            for index, code in enumerate(codes)
        }

    @property
    def names(self) -> list[str]:
        """Feature names in vector order; one-hot indicators have names such as ``city_13``."""
        return [*_SCALAR_FEATURES, *self._flags()]

    def named_columns(self) -> DataFrame:
        """Return the matrix with its one-hot arrays expanded into named indicator columns."""
        return self.table.select(
            "msno", *_SCALAR_FEATURES, *alias_columns(self._flags())
        )

    def vectors(self) -> DataFrame:
        """Assemble one ``member_vector`` per user, filling nulls with 0."""
        flags = [
            col(f"{attribute}_flags").cast("array<double>") for attribute in self.codes
        ]
        vector = concat(to_double_array(map(or_zero, _SCALAR_FEATURES)), *flags)
        return self.table.select("msno", vector.alias("member_vector"))


def member_matrix(members: DataFrame, as_of: date = AS_OF) -> MemberMatrix:
    """Standardise age and tenure, and one-hot encode gender, channel and city (drop-first)."""
    with_tenure = parse_date_columns(members, "registration_init_time").withColumn(
        "reg_days", tenure(as_of)
    )
    moments = fit_moments(with_tenure, ["bd", "reg_days"])
    codes = {
        name: categories[1:]
        for name, categories in fit_categories(members, _ONE_HOT_COLUMNS).items()
    }
    encoded = {
        "bd_scaled": z_score("bd", moments["bd"]),
        "gender_male": flag(col("gender") == "male"),
        "gender_unknown": 1 - flag(col("gender").isin(*KNOWN_GENDERS)),
        "reg_days_scaled": z_score("reg_days", moments["reg_days"]),
        **{f"{name}_flags": one_hot(name, codes[name]) for name in _ONE_HOT_COLUMNS},
    }
    return MemberMatrix(with_tenure.select("msno", *alias_columns(encoded)), codes)


def upsert_members(existing: DataFrame, release: DataFrame) -> DataFrame:
    """Upsert a release into the members table, using each user's row with the highest ``line_id``.

    ``outcome`` records whether a user was ``inserted``, ``updated`` or ``unchanged``. Rows are
    compared as structs, so field comparisons are null-safe.
    """
    record = struct(*ATTRIBUTES)
    old = col("old")
    new = col("new")
    latest_records = release.groupBy("msno").agg(max_by(record, "line_id").alias("new"))
    outcome = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    return (
        existing.select("msno", record.alias("old"))
        .join(latest_records, "msno", "full")
        .select("msno", coalesce(new, old).alias("member"), outcome.alias("outcome"))
        .select("msno", "member.*", "outcome")
    )
