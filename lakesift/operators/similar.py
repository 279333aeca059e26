"""Fuzzy join: rows whose texts differ by a few typing errors.

Two errors leave much of a text whole and nearly at its place, so known texts are filed under some of
their parts and the texts to match look these up. Parts are measured in sixths of a text. With at most
two errors, the first or the last third is whole, or else each of them holds exactly one error; then all
between them is whole, and so is one half of each. Edit distances confirm what is found.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesift.session import stored

MAX_EDITS = 2
# Known rows under one part of the address; beyond, the part is combined with one of the name.
COMMON_PART = 20
# The time of Spark's edit distance grows with the square of the length; texts of so many characters are
# compared from one error to the next instead.
LONG_TEXT = 100

# Parts of a text, each made of (start, length) pieces, for a sixth of it and the shift left by an error before.
Parts = Callable[[Column, Column, int], list[list[tuple[Column, Column]]]]


def ends(length: Column, sixth: Column, shift: int) -> list[list[tuple[Column, Column]]]:
    """The first and the last third, which no error before or after them has moved."""
    return [] if shift else [[(F.lit(0), sixth * 2)], [(length - sixth * 2, sixth * 2)]]


def middle(length: Column, sixth: Column, shift: int) -> list[list[tuple[Column, Column]]]:
    """The middle third, for texts with one error in each of the outer ones."""
    return [[(sixth * 2 + shift, sixth * 2)]]


def wide_middle(length: Column, sixth: Column, shift: int) -> list[list[tuple[Column, Column]]]:
    """The middle third together with the whole half of an outer one or of both, which fewer texts share."""
    return [[(F.lit(0), sixth), (sixth * 2 + shift, sixth * 2)],
            [(sixth + shift, sixth * 4)],
            [(sixth + shift, sixth * 3), (length - sixth, sixth)]]


def _keys(text: str, longer: int, shift: int, kinds: tuple[Parts, ...]) -> list[Column]:
    length = F.char_length(text)
    sixth = F.greatest(F.floor((length + longer) / 6), F.lit(0)).cast("int")
    read = lambda start, size: F.substr(F.col(text), start + 1, size)
    return [F.xxhash64(F.lit(f"{kind.__name__}{i}"), *[read(*piece) for piece in pieces])
            for kind in kinds for i, pieces in enumerate(kind(length, sixth, shift))]


def filed_parts(text: str, *kinds: Parts) -> Column:
    """The keys under which a known text is filed."""
    return F.array(*_keys(text, 0, 0, kinds))


def sought_parts(text: str, *kinds: Parts) -> Column:
    """The keys under which a text finds all known ones within MAX_EDITS.

    Those are up to MAX_EDITS characters longer or shorter, so their sixths have one of two lengths.
    """
    return F.array_distinct(F.array(*[key for longer in (-MAX_EDITS, MAX_EDITS) for shift in (-1, 0, 1)
                                      for key in _keys(text, longer, shift, kinds)]))


def _without_equal_start(pair: Column) -> Column:
    """Two texts from the first character on in which they differ, found by cutting off ever smaller pieces."""
    def cut(pair: Column, size: Column) -> Column:
        begin, rest = (lambda text: F.substr(text, F.lit(1), size)), (lambda text: F.substr(text, size + 1))
        return F.when(begin(pair["x"]) == begin(pair["y"]), _pair(rest(pair["x"]), rest(pair["y"]))).otherwise(pair)

    sizes = F.transform(F.sequence(F.ceil(F.log2(F.char_length(pair["x"]) + 1)).cast("int"), F.lit(0), F.lit(-1)),
                        lambda power: F.pow(F.lit(2), power).cast("int"))
    return F.aggregate(sizes, pair, cut)


def _pair(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def _long_edits(a: Column, b: Column) -> Column:
    """Edit distance of long texts: wherever they differ, each kind of error is tried and the rest compared."""
    def one_error(pair: Column) -> Column:
        x, y = pair["x"], pair["y"]
        rest = lambda text: F.substr(text, F.lit(2))
        return F.array(_pair(rest(x), rest(y)), _pair(rest(x), y), _pair(x, rest(y)))

    def tried(state: Column, errors: Column) -> Column:
        pairs = F.flatten(F.transform(F.transform(state["pairs"], _without_equal_start), one_error))
        equal = F.exists(pairs, lambda pair: pair["x"] == pair["y"])
        return F.when(state["edits"] >= 0, state).otherwise(
            F.struct(F.when(equal, errors).otherwise(-1).alias("edits"), pairs.alias("pairs")))

    start = F.struct(F.when(a == b, 0).otherwise(-1).alias("edits"), F.array(_pair(a, b)).alias("pairs"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(MAX_EDITS)), start, tried, lambda state: state["edits"])


def edits(a: str, b: str) -> Column:
    """Edit distance of two texts, or -1 beyond MAX_EDITS."""
    begin = lambda text: F.substr(F.col(text), F.lit(1), F.lit(LONG_TEXT))
    return F.when(F.abs(F.char_length(a) - F.char_length(b)) > MAX_EDITS, -1).when(
        F.char_length(a) < LONG_TEXT, F.levenshtein(a, b, MAX_EDITS)).when(
        # Beginnings of equal length differ by the errors in them and by as many characters moved over their end.
        F.levenshtein(begin(a), begin(b), 2 * MAX_EDITS) < 0, -1).otherwise(_long_edits(F.col(a), F.col(b)))


def _closest(rows: DataFrame, known: DataFrame, name: str, address: str, kind: Parts) -> DataFrame:
    """The best known text (``edits``, ``known_id``) of each row that shares such a part of the address with one."""
    filed = known.withColumn("part", F.explode(filed_parts("known_address", kind)))
    sought = rows.withColumn("part", F.explode(sought_parts(address, kind)))
    common = stored(filed.groupBy("part").count().where(F.col("count") > COMMON_PART).select("part"), "common-parts")
    rare_pairs = sought.join(filed.join(common, "part", "left_anti"), "part")
    shared = stored(sought.join(common, "part", "left_semi"), "sought-common-parts")
    by_name = lambda df, keys: df.withColumn("name_part", F.explode(keys))
    common_pairs = by_name(shared, sought_parts(name, ends, middle)).join(
        by_name(filed.join(shared.select("part").distinct(), "part", "left_semi"), filed_parts("known_name", ends, middle)),
        ["part", "name_part"]).drop("name_part")
    close = rare_pairs.unionByName(common_pairs).withColumn("n", edits(name, "known_name")).where("n >= 0").withColumn(
        "a", edits(address, "known_address")).where("a >= 0")
    return close.groupBy(name, address).agg(F.min(F.struct((F.col("n") + F.col("a")).alias("edits"), "known_id")).alias("best"))


def match_similar(rows: DataFrame, known: DataFrame, id_col: str, name: str, address: str) -> DataFrame:
    """Best match of each row among known rows whose name and address each differ by at most two edits.

    Returns the row's id, ``matched_<id>`` and ``edits``, their sum, both NULL without a match. The
    fewest edits win, then the smallest known id. Names and addresses that are NULL, empty or only
    spaces match nothing. Rows with equal texts are compared once. An address part that many known
    rows share proposes only rows that share a part of the name too.

    Rows are searched in three steps, each only for those that the steps before cannot have settled:
    equal texts, addresses that share an end, addresses with an error at both ends.
    """
    side = lambda df, known_id, is_known: df.where((F.trim(name) != "") & (F.trim(address) != "")).select(
        name, address, known_id.alias("known_id"), F.lit(is_known).alias("known"), F.lit(not is_known).alias("sought"))
    no_id = F.lit(None).cast(known.schema[id_col].dataType)
    texts = stored(side(known, F.col(id_col), True).unionByName(side(rows, no_id, False)).groupBy(name, address).agg(
        F.min("known_id").alias("known_id"), F.max("known").alias("known"), F.max("sought").alias("sought")), "texts")
    filed = texts.where("known").select(F.col(name).alias("known_name"), F.col(address).alias("known_address"), "known_id")
    equal = texts.where("known AND sought").select(name, address, F.struct(F.lit(0).alias("edits"), "known_id").alias("best"))
    unequal = texts.where("sought AND NOT known").select(name, address)
    near = stored(_closest(unequal, filed, name, address, ends), "near-texts")
    # A match that shares no end has two errors in the address alone.
    unsettled = unequal.join(near.where(F.col("best.edits") < 2), [name, address], "left_anti")
    far = _closest(unsettled, filed, name, address, wide_middle)
    best = equal.unionByName(near).unionByName(far).groupBy(name, address).agg(F.min("best").alias("best"))
    return rows.select(id_col, name, address).join(best, [name, address], "left").select(
        id_col, F.col("best.known_id").alias(f"matched_{id_col}"), F.col("best.edits").alias("edits"))
