"""Players who probably appear in several tournaments under slightly different spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopscope.operators.players import PLAYER_KEY


def plain_name(name: str) -> str:
    """Letters and digits only, in lower case and without accents."""
    return "".join(c for c in unicodedata.normalize("NFKD", name).lower() if unicodedata.category(c)[0] in "LN")


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different texts ``name`` and ``other`` that one edit turns into each other, in both directions.

    Such texts are equal once the right character is left out of one or both.
    So each is filed under itself and under all it becomes by leaving one
    character out, and only texts filed together are compared.
    """
    size = F.char_length("name")
    shorter = F.transform(F.sequence(F.lit(1), size), lambda at: F.concat(
        F.substring(F.col("name"), F.lit(1), at - 1), F.substring(F.col("name"), at + 1, size)))
    filed = names.select("name", F.explode(F.array_distinct(F.array_append(shorter, F.col("name")))).alias("key"))
    pairs = filed.join(filed.withColumnRenamed("name", "other"), "key").where(F.col("name") != F.col("other"))
    return pairs.where(F.levenshtein("name", "other") == 1).select("name", "other").distinct()


def player_matches(player_box: DataFrame) -> DataFrame:
    """Pairs of players of different tournaments whose plain names are equal or one edit apart.

    Case, accents, spaces and punctuation don't matter (see ``plain_name``);
    nor do teams, since players change clubs.  Each pair is listed once, the
    smaller tournament first.  Names without a letter or digit match nothing.
    """
    @F.pandas_udf("string")
    def plain_names(names: pd.Series) -> pd.Series:
        return names.map(plain_name, na_action="ignore")

    players = player_box.select(*PLAYER_KEY).distinct()
    plain = players.select("player").distinct().withColumn("name", plain_names("player")).where("name != ''")
    named = players.join(plain, "player")
    names = plain.select("name").distinct()
    links = (similar_names(names).withColumn("edits", F.lit(1))
             .unionByName(names.select("name", F.col("name").alias("other"), F.lit(0).alias("edits"))))
    others = named.select(F.col("name").alias("other"), *[F.col(c).alias(f"other_{c}") for c in PLAYER_KEY])
    return (named.join(links, "name").join(others, "other").where(F.col("tournament_id") < F.col("other_tournament_id"))
            .select(*PLAYER_KEY, *[f"other_{c}" for c in PLAYER_KEY], "edits"))
