"""Expressions for channel, device and model labels."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, initcap, lit, lower, right, translate, when

from marginlens.functions.numbers import ColumnOrName, as_column

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_label(label: ColumnOrName) -> Column:
    """Trim and lowercase a label. Null stays null; a blank label becomes an empty string."""
    label = as_column(label)
    # Trimming by a character set is slow, and most labels start and end in visible ASCII.
    is_trimmed = label.between("!", "~") & right(label, lit(1)).between("!", "~")
    return lower(when(is_trimmed, label).otherwise(btrim(label, lit(WHITE_SPACE))))


def format_label(label: ColumnOrName) -> Column:
    """Capitalize each word of a snake-case label: `paid_social` becomes `Paid_Social`."""
    return translate(initcap(translate(label, "_", " ")), " ", "_")


def significance(p_value: ColumnOrName) -> Column:
    """Map a p-value to significance stars at the 1%, 5% and 10% levels."""
    p = as_column(p_value)
    return (
        when(p < 0.01, "***").when(p < 0.05, "**").when(p < 0.1, "*").otherwise("n.s.")
    )
