"""Action and period dictionaries of the play-by-play pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Action phrases and their codes, in matching order: longest phrase first,
# equal lengths in dictionary order.  The first phrase contained in the text
# (case-sensitive) gives the code.  2PA, 3PA and FTA are misses; TO is a
# time-out, not a turnover.
ACTION_PHRASES = [
    ("Missed Three Pointer", "3PA"),
    ("Missed Two Pointer", "2PA"),
    ("Missed Free Throw", "FTA"),
    ("Three Pointer", "3PM"),
    ("Shot Rejected", "BLKRec"),
    ("Two Pointer", "2PM"),
    ("Off Rebound", "OREB"),
    ("Def Rebound", "DREB"),
    ("TV Time Out", "TO"),
    ("Free Throw", "FTM"),
    ("Foul Drawn", "PFRec"),
    ("Turnover", "TOV"),
    ("Time Out", "TO"),
    ("Rebound", "REB"),
    ("Assist", "AST"),
    ("Block", "BLK"),
    ("Steal", "STL"),
    ("Foul", "PF"),
    ("Out", "OUT"),
    ("In", "IN"),
]

UNKNOWN = "UNKNOWN"

# Period button labels and their numbers; any other label has no number and
# sorts after these.
PERIOD_NUMBERS = [
    ("1er Cuarto", 1),
    ("2º Cuarto", 2),
    ("3er Cuarto", 3),
    ("4º Cuarto", 4),
    ("Prórroga", 5),
]
UNKNOWN_PERIOD_SORT = 99


def action_code(action: Column, phrases=ACTION_PHRASES) -> Column:
    """Code of the first phrase contained in the text; NULL text reads as ''."""
    text = F.coalesce(action, F.lit(""))
    expr = None
    for phrase, code in phrases:
        cond = text.contains(phrase)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(UNKNOWN))


def period_number(label: Column) -> Column:
    """Number of a known period label (exact text), else NULL."""
    expr = None
    for name, number in PERIOD_NUMBERS:
        cond = label == F.lit(name)
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr.cast("int")
