"""Array Column functions over route steps.

Route step lists arrive as text joined by a vertical bar.  They are split on
the literal bar (escaped, since ``split`` takes a regular expression) and
counted with higher-order functions, one projection per route.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAR = r"\|"
BAR_OR_COMMA = r"[,|]"

# Direction words grouped as the counts use them.
RIGHT_FORMS = ("right", "slight right", "sharp right")
LEFT_FORMS = ("left", "slight left", "sharp left")

# Maneuver words behind each maneuver count.
MANEUVER_GROUPS = {
    "end_of_road": ("end of road",),
    "continue_count": ("continue",),
    "ramp": ("on ramp", "off ramp"),
    "fork": ("fork",),
    "turn": ("turn",),
    "merge": ("merge",),
    "roundabout": ("roundabout", "roundabout turn", "rotary"),
}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_text_steps(col: Column | str) -> Column:
    """Bar-joined text to an array of text in step order; null stays null."""
    return F.split(_c(col), BAR)


def split_number_steps(col: Column | str) -> Column:
    """Bar-joined numbers to an array of doubles (an unreadable element is null)."""
    return F.transform(F.split(_c(col), BAR), lambda x: x.try_cast("double"))


def split_locations(col: Column | str) -> Column:
    """``lon,lat|lon,lat`` to one flat array of doubles, two per step in file order."""
    return F.transform(F.split(_c(col), BAR_OR_COMMA), lambda x: x.try_cast("double"))


def turn_directions(maneuvers: Column | str, directions: Column | str) -> Column:
    """Directions of the steps whose maneuver is exactly ``turn``, in order."""
    mans = _c(maneuvers)
    return F.filter(_c(directions), lambda d, i: F.get(mans, i) == F.lit("turn"))


def count_in(arr: Column | str, values) -> Column:
    """How many elements equal one of ``values`` (0 for a null array)."""
    vals = [F.lit(v) for v in values]
    return F.coalesce(F.size(F.filter(_c(arr), lambda x: x.isin(*vals))), F.lit(0)).cast("int")


def route_counts(maneuvers: Column | str, directions: Column | str) -> dict[str, Column]:
    """The turn, direction and maneuver counts of one route."""
    turns = turn_directions(maneuvers, directions)
    out = {
        "turn_right": count_in(turns, RIGHT_FORMS),
        "turn_left": count_in(turns, LEFT_FORMS),
        "turn_uturn": count_in(turns, ("uturn",)),
        "direct_right": count_in(directions, RIGHT_FORMS),
        "direct_left": count_in(directions, LEFT_FORMS),
        "direct_straight": count_in(directions, ("straight",)),
        "direct_uturn": count_in(directions, ("uturn",)),
    }
    for name, words in MANEUVER_GROUPS.items():
        out[name] = count_in(maneuvers, words)
    return out
