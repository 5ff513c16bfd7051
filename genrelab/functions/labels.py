"""Genre label expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import preset


def main_genre(genres: Column, targets=None, delimiter: str = "|") -> Column:
    """First token of the film's own pipe-delimited genre list that is a target.

    Case-sensitive and untrimmed: 'drama' and ' Drama' do not match. NULL when
    no token matches (or genres is NULL).
    """
    targets = preset.GENRE_TARGETS if targets is None else targets
    lookup = F.create_map(*[x for k, v in targets.items() for x in (F.lit(k), F.lit(v))])
    tokens = F.split(genres, "\\" + delimiter if delimiter in ".|*+?^$()[]{}\\" else delimiter)
    mapped = F.array_compact(F.transform(tokens, lambda t: F.try_element_at(lookup, t)))
    return F.get(mapped, 0)


def encode_label(genre: Column, classes=preset.CLASSES) -> Column:
    """Class name -> index in sorted class order; an unknown class raises."""
    ordered = sorted(classes)
    pos = F.array_position(F.array(*[F.lit(c) for c in ordered]), genre)
    return (
        F.when(pos > 0, (pos - 1).cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit("unknown class: "), F.coalesce(genre, F.lit("NULL")))))
        .cast("int")
    )
