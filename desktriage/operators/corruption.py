"""Seeded injection of realistic data quality defects, for testing the robustness of cleaning, joins and models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desktriage.functions.draws import uniform, random_int_below
from desktriage.functions.text import capitalize
from desktriage.layout import MEASURE_COLUMNS, SEED
from desktriage.operators.dedup import keep_first
from desktriage.operators.joins import salted_left_join
from desktriage.operators.ranking import add_row_numbers
from desktriage.runtime import materialize


def _append(suffix: str) -> Callable[[Column], Column]:
    return lambda text: F.concat(text, F.lit(suffix))


# Typical noise in customer messages. The URL and email address are fictitious.
TEXT_EDITS: dict[str, Callable[[Column], Column]] = {
    "upper": F.upper,
    "bang": _append("!!!"),
    "emoticon": _append(" :-("),
    "url": _append(" https://help.desk.example/case"),
    "email": _append(" someone@mail.example"),
    "entities": _append(" &quot;&nbsp;&quot;"),
    "tags": _append(" <div><hr></div>"),
    "ellipsis": lambda text: F.regexp_replace(text, r"\A([^.]*+)\.", "$1..."),
    "pad": lambda text: F.concat(F.lit("  "), text, F.lit("  ")),
    "newline": lambda text: F.regexp_replace(text, r"(?s)\A(.*?)\. ", "$1.\n"),
    "spaces": lambda text: F.regexp_replace(
        text, r"\A([^ ]*+) (?:([^ ]*+)( ))?", "$1  $2$3$3"
    ),
}
MAX_EDITS = 3

# Sentinel values that faulty systems write in place of real data, and the injection rate of each defect.
SENTINELS = {
    "account_age_days": 99_999,
    "total_spent": 999_999,
    "avg_response_satisfaction": 10,
}
SENTINEL_RATE = 0.03
RECASED_COLUMNS = ("channel", "product_category", "region")
RECASING_RATE = 0.1
NULL_RATES = dict.fromkeys((*MEASURE_COLUMNS, "channel", "product_category"), 0.03) | {
    "ticket_text": 0.05
}


def add_text_noise(
    df: DataFrame,
    key: str = "id",
    text_col: str = "ticket_text",
    rate: float = 0.4,
    seed: int = SEED,
) -> DataFrame:
    """Add ``noisy_text`` by applying up to three distinct ``edits``, in random order, to a fraction of the rows."""
    is_edited = F.isnotnull(text_col) & (uniform(seed, "edited", F.col(key)) < rate)
    n_edits = F.when(
        is_edited, random_int_below(MAX_EDITS, seed, "edit count", F.col(key)) + 1
    )
    noisy_df = df.withColumns(
        {
            "noisy_text": F.col(text_col),
            "_count": n_edits,
            "_unused": F.lit(list(TEXT_EDITS)),
        }
    )
    edit_cols = [f"_edit{step}" for step in range(MAX_EDITS)]
    for step, edit_col in enumerate(edit_cols):
        edit_index = random_int_below(
            len(TEXT_EDITS) - step, seed, edit_col, F.col(key)
        ).cast("int")
        noisy_df = noisy_df.withColumn(
            edit_col, F.when(F.col("_count") > step, F.get("_unused", edit_index))
        )
        branches = [
            F.when(F.col(edit_col) == name, edit(F.col("noisy_text")))
            for name, edit in TEXT_EDITS.items()
        ]
        noisy_df = noisy_df.withColumns(
            {
                "noisy_text": F.coalesce(*branches, "noisy_text"),
                "_unused": F.array_remove("_unused", F.col(edit_col)),
            }
        )
    return noisy_df.select(
        *df.columns, F.concat_ws(",", *edit_cols).alias("edits"), "noisy_text"
    )


def add_defects(
    tickets: DataFrame, key: str = "ticket_id", seed: int = SEED
) -> DataFrame:
    """Inject sentinels, negative response times and inconsistent casing into joined tickets, then inject nulls."""

    def draw_uniform(defect: str, name: str) -> Column:
        return uniform(seed, f"{defect} {name}", F.col(key))

    outliers = SENTINELS | {
        "response_time_hours": -1 - 9 * draw_uniform("depth", "response_time_hours")
    }
    outlier_exprs = {
        name: F.when(draw_uniform("outlier", name) < SENTINEL_RATE, value).otherwise(
            F.col(name)
        )
        for name, value in outliers.items()
    }
    casing_exprs = {
        name: F.when(draw_uniform("case", name) < RECASING_RATE, F.upper(name))
        .when(draw_uniform("case", name) < 2 * RECASING_RATE, capitalize(F.col(name)))
        .otherwise(F.col(name))
        for name in RECASED_COLUMNS
    }
    null_exprs = {
        name: F.when(draw_uniform("null", name) >= rate, F.col(name))
        for name, rate in NULL_RATES.items()
    }
    return tickets.withColumns(outlier_exprs | casing_exprs).withColumns(null_exprs)


def generate_duplicates(
    tickets: DataFrame, rows_per_duplicate: int = 100, seed: int = SEED
) -> DataFrame:
    """Generate duplicate-key rows that combine one random row's ticket_id with the content of another (``donor_id``).

    When sorted by ticket_id, each key occupies a contiguous range of positions. The donor is sampled from the
    positions outside that range, so no retries are needed regardless of key skew.
    """
    n_rows, max_id = tickets.agg(F.count("*"), F.max("id")).first()
    indexed_df = materialize(
        add_row_numbers(tickets.select("ticket_id", "id"), ["ticket_id", "id"]),
        "positions",
    )
    key_ranges = indexed_df.groupBy("ticket_id").agg(
        F.min("position").alias("start"), F.count("*").alias("length")
    )

    sample_ids = tickets.sparkSession.range(1, n_rows // rows_per_duplicate + 1)
    sampled_keys = sample_ids.withColumn(
        "position", random_int_below(n_rows, seed, "reused key", F.col("id"))
    )
    sampled_keys = sampled_keys.join(
        indexed_df.select("position", "ticket_id"), "position"
    )
    donor_index = random_int_below(n_rows - F.col("length"), seed, "donor", F.col("id"))
    donors = (
        salted_left_join(
            sampled_keys, [key_ranges.withColumn("id", F.col("start"))], "ticket_id"
        )
        .withColumn("other", F.when(F.col("length") < n_rows, donor_index))
        .withColumn(
            "position",
            F.col("other")
            + F.when(F.col("other") < F.col("start"), 0).otherwise(F.col("length")),
        )
        .join(indexed_df.select("position", F.col("id").alias("donor_id")), "position")
        .select((F.col("id") + (max_id or 0)).alias("id"), "ticket_id", "donor_id")
    )
    return donors.join(
        tickets.withColumnsRenamed({"id": "donor_id", "ticket_id": "donor_ticket_id"}),
        "donor_id",
    )


def duplicate_side_rows(side_df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Copy the donor's first side table row under the reused key for each row from :func:`generate_duplicates`."""
    keys = duplicates.select(
        "id",
        F.col("ticket_id").alias("reused"),
        F.col("donor_ticket_id").alias("ticket_id"),
    )
    matches = salted_left_join(
        keys, [keep_first(side_df).withColumn("found", F.lit(True))], "ticket_id"
    ).where("found")
    # Offset the new ids past the side table's maximum id, preserving their order.
    id_offset = (
        side_df.select(F.max("id")).scalar()
        + 1
        - duplicates.select(F.min("id")).scalar()
    )
    return matches.withColumns(
        {"id": F.col("id") + id_offset, "ticket_id": F.col("reused")}
    ).select(side_df.columns)
