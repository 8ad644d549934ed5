"""Matching free text against dictionaries: folding, substrings, edit distance,
step cascades, colour token routing and multi-value cells.

All matchers are equi-joins on derived keys or expressions built from small
dictionary rows; none pairs every record with every dictionary entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.functions.text import clean, fold_width, upper_invariant, utrim
from goldleaf.operators.spelling import near_spellings
from goldleaf.session import materialize
from goldleaf.sources.tables import Tables

COLOR_OUTPUT_EMPTY = "COLOR_OUTPUT_EMPTY"
GRADE_ORDER = {"OK": 0, "WARN": 1}


def fold_label(c: Column | str) -> Column:
    """Width and case folding: full-width ASCII to ASCII, U+3000 to space, trim, upper."""
    return upper_invariant(utrim(fold_width(c)))


# ---------------------------------------------------------------- exact after folding


def normalized_match(feed: DataFrame, t: Tables) -> DataFrame:
    """Brand labels matched to canonical brand names after width and case folding."""
    brands = t.small("brand_dim").filter(F.col("is_active")).groupBy(
        upper_invariant("g_brand_nm").alias("_name")
    ).agg(F.min("g_brand_id").alias("g_brand_id"))
    brands = t.hint(brands, "brand_dim")
    rows = feed.filter(clean("brand_nm").isNotNull()).withColumn("folded", fold_label("brand_nm"))
    return rows.join(brands, rows.folded == brands._name, "left").select("file_id", "line_no", "folded", "g_brand_id")


# ---------------------------------------------------------------- substrings


def substring_match(feed: DataFrame, t: Tables, group: str = "MATERIAL", cell: str = "material") -> DataFrame:
    """Dictionary items whose label occurs inside a free-text cell, one row per hit.

    Each cell's distinct substrings of the label lengths that occur in the
    dictionary are equi-joined with the labels, which finds every hit without
    testing each cell against each item. Work per cell depends on its length,
    not on the dictionary's.
    """
    items = t.read("list_items").filter(F.col("is_active") & (F.col("g_list_group_cd") == group)).select(
        F.col("g_list_item_id").cast("bigint").alias("g_list_item_id"), "g_item_cd", "g_item_label"
    )
    text = F.col(cell)
    labels = items.filter(F.col("g_item_label").isNotNull())
    # the distinct label lengths: bounded by the longest label, not by the dictionary's size
    lengths = sorted(r[0] for r in labels.select(F.length("g_item_label")).distinct().collect())
    pieces = [_substrings_of_length(text, size) for size in lengths] or [F.array().cast("array<string>")]
    probes = feed.filter(text.isNotNull()).select(
        "file_id", "line_no", F.explode(F.array_distinct(F.flatten(F.array(*pieces)))).alias("_piece")
    )
    labels = t.hint(labels, "list_items")
    return probes.join(labels, probes._piece == labels.g_item_label).select("file_id", "line_no", "g_list_item_id", "g_item_cd")


def _substrings_of_length(text: Column, size: int) -> Column:
    """Every substring of ``text`` with ``size`` characters (the empty string for size 0)."""
    if size == 0:
        return F.array(F.lit(""))
    n = F.length(text)
    starts = F.sequence(F.lit(1), n - F.lit(size) + 1)
    return F.when(n >= size, F.transform(starts, lambda i: F.substring(text, i, size))).otherwise(
        F.array().cast("array<string>")
    )


# ---------------------------------------------------------------- edit distance


def fuzzy_match(feed: DataFrame, t: Tables, max_distance: int = 1) -> DataFrame:
    """Brand labels matched to the closest canonical brand within ``max_distance`` edits.

    Distinct labels are matched once, against brands that share a segment with
    them, and joined back.
    """
    brands = t.small("brand_dim").filter(F.col("is_active")).select(F.col("g_brand_id").alias("id"), upper_invariant("g_brand_nm").alias("name"))
    rows = feed.filter(clean("brand_nm").isNotNull()).withColumn("label", upper_invariant(utrim("brand_nm")))
    near = near_spellings(rows.select("label").distinct(), brands, max_distance)
    best = t.bounded(materialize(near.groupBy("label").agg(F.min(F.struct("distance", "id")).alias("best"))))
    return rows.join(best, "label", "left").select("file_id", "line_no", F.col("best.id").alias("g_brand_id"), F.col("best.distance").alias("distance"))


# ---------------------------------------------------------------- cascades


def matcher_cascade(records: DataFrame, t: Tables, attr_cd: str = "BRAND") -> DataFrame:
    """Brand policies tried in step order; the first step that finds a brand wins.

    Each step is one broadcast lookup keyed by company and the step's cell;
    the steps are combined with ``coalesce`` in order, so the records are
    scanned once.
    """
    steps = (
        t.read("cleanse_policies")
        .filter(F.col("is_active") & (F.col("attr_cd") == attr_cd))
        .select("policy_id", "matcher_kind", "step_no")
        .collect()
    )
    steps = sorted(steps, key=lambda r: (r["step_no"] == 0, r["step_no"], r["policy_id"]))
    xw = t.small("brand_crosswalk").filter(F.col("is_active"))
    dim = t.small("brand_dim").filter(F.col("is_active")).select("g_brand_id")
    valid = xw.join(dim, "g_brand_id")
    r = records.withColumn("_bid", clean("brand_id")).withColumn("_bnm", clean("brand_nm"))
    r = r.filter(F.col("_bid").isNotNull() | F.col("_bnm").isNotNull())
    hits = []
    for i, s in enumerate(steps):
        if s["matcher_kind"] == "ID_EXACT":
            key_col, cell = "source_brand_id", "_bid"
        elif s["matcher_kind"] == "LABEL_EXACT":
            key_col, cell = "source_brand_nm", "_bnm"
        else:
            continue
        lk = valid.filter(F.col(key_col).isNotNull()).groupBy("group_company_cd", key_col).agg(
            F.min_by("g_brand_id", F.col("map_id")).alias(f"_g{i}")
        )
        lk = t.hint(lk.select(F.col("group_company_cd").alias(f"_co{i}"), F.col(key_col).alias(f"_k{i}"), f"_g{i}"), "brand_crosswalk", "brand_dim")
        r = r.join(lk, (r.company_cd == lk[f"_co{i}"]) & (r[cell] == lk[f"_k{i}"]), "left").drop(f"_co{i}", f"_k{i}")
        hits.append((F.col(f"_g{i}"), s["policy_id"]))
    if not hits:
        return r.select("file_id", "line_no", F.lit(None).cast("bigint").alias("g_brand_id"), F.lit(None).cast("bigint").alias("policy_id"))
    brand = F.coalesce(*[h for h, _ in hits])
    policy = F.coalesce(*[F.when(h.isNotNull(), F.lit(p).cast("bigint")) for h, p in hits])
    return r.select("file_id", "line_no", brand.alias("g_brand_id"), policy.alias("policy_id"))


# ---------------------------------------------------------------- colour tokens


_EMPTY_HITS = "array<struct<p:int,l:int>>"


def fold_case(text: Column) -> Column:
    """Lower case, character by character, so that positions and lengths stay.

    Three characters are settled beforehand: long s is an s, sigma has one
    lower-case form wherever it stands, and I with a dot, whose lower-case form
    has two characters, equals only itself.
    """
    return F.lower(F.translate(text, "\u017f\u03a3\u03c2\u0130", "s\u03c3\u03c3\ue000"))


class TokenDictionary:
    """Colour tokens as rule data: a longest-match scan per company and a token-to-item map.

    Tokens are the group's active item codes plus each company's crosswalk
    aliases of active items; the token-to-item map is keyed by (company,
    lower-case token), the lowest item id winning among equal spellings.

    The vocabulary stays a table whatever its size: distinct texts are cut
    into substrings of the token lengths that occur, folded as the tokens are
    and equi-joined with them, and each text's matches are then taken from left
    to right, the longest first.
    """

    def __init__(self, t: Tables, group: str = "COLOR"):
        items = t.read("list_items").filter(F.col("is_active") & (F.col("g_list_group_cd") == group)).select(
            "g_list_item_id", "g_item_cd"
        )
        code_tokens = items.select(
            F.lit("").alias("company_cd"), F.col("g_item_cd").alias("token"), "g_list_item_id", "g_item_cd"
        )
        aliases = (
            t.read("attr_crosswalk")
            .filter(F.col("is_active") & (F.col("g_list_group_cd") == group) & F.col("source_attr_nm").isNotNull())
            .join(items, "g_list_item_id")
            .select(F.col("group_company_cd").alias("company_cd"), F.col("source_attr_nm").alias("token"), "g_list_item_id", "g_item_cd")
        )
        tokens = code_tokens.unionByName(aliases).filter(F.length("token") > 0)
        # companies with aliases of their own: at most one per company row
        self.companies = sorted(
            r[0] for r in tokens.filter(F.col("company_cd") != "").select("company_cd").distinct().collect()
        )
        keys = F.array(*[F.lit(c) for c in ["", *self.companies]])
        common = tokens.filter(F.col("company_cd") == "").select(
            F.explode(keys).alias("_mco"), "token", "g_list_item_id", "g_item_cd"
        )
        own = tokens.filter(F.col("company_cd") != "").select(
            F.col("company_cd").alias("_mco"), "token", "g_list_item_id", "g_item_cd"
        )
        mapping = (
            common.unionByName(own)
            .groupBy("_mco", fold_case(F.col("token")).alias("_tok"))
            .agg(F.min_by(F.struct("g_list_item_id", "g_item_cd"), F.col("g_list_item_id")).alias("_i"))
            .select("_mco", "_tok", F.col("_i.g_list_item_id").alias("_tid"), F.col("_i.g_item_cd").alias("token_item_cd"))
        )
        # The common tokens are repeated for each company, so the map itself is what must be small.
        self.items = t.bounded(mapping)
        # distinct token lengths: bounded by the longest token, not by the vocabulary's size
        self.lengths = sorted(r[0] for r in mapping.select(F.length("_tok")).distinct().collect())

    def pattern_key(self, company: Column) -> Column:
        """The vocabulary a company uses: its own (with the common tokens), or the common one."""
        return F.when(company.isin(*self.companies), company).otherwise(F.lit("")) if self.companies else F.lit("")

    def with_tokens(
        self, records: DataFrame, text: Column, found: str, leftover: str | None = None, company_col: str = "company_cd"
    ) -> DataFrame:
        """Add ``_pkey``, the tokens found in ``text`` left to right (``found``) and, if named, the text
        left when they are removed (``leftover``, null when nothing is left). A null text finds null."""
        r = records.withColumn("_pkey", self.pattern_key(F.col(company_col))).withColumn("_ttext", text)
        scanned = self.scan(r.select("_pkey", "_ttext").filter(F.col("_ttext").isNotNull()).distinct())
        cols = [F.col("_f").alias(found)] + ([F.col("_l").alias(leftover)] if leftover else [])
        scanned = scanned.select("_pkey", "_ttext", *cols)
        return r.join(scanned, ["_pkey", "_ttext"], "left").drop("_ttext")

    def scan(self, texts: DataFrame) -> DataFrame:
        """Longest-match left-to-right scan of distinct (``_pkey``, ``_ttext``) by equi-join."""
        text = F.col("_ttext")
        n = F.length(text)

        def cut(size: int) -> Column:
            starts = F.sequence(F.lit(1), n - F.lit(size) + 1)
            pieces = F.transform(
                starts, lambda i: F.struct(i.alias("p"), F.lit(size).alias("l"), fold_case(F.substring(text, i, size)).alias("piece"))
            )
            return F.when(n >= size, pieces).otherwise(F.array().cast("array<struct<p:int,l:int,piece:string>>"))

        probes = texts.select("_pkey", "_ttext", F.explode(F.flatten(F.array(*[cut(s) for s in self.lengths] or [F.array().cast("array<struct<p:int,l:int,piece:string>>")]))).alias("_c"))
        vocab = self.items.select("_mco", "_tok")
        hits = probes.join(vocab, (probes._pkey == vocab._mco) & (F.col("_c.piece") == vocab._tok))
        longest = hits.groupBy("_pkey", "_ttext", F.col("_c.p").alias("p")).agg(F.max("_c.l").alias("l"))
        per_text = longest.groupBy("_pkey", "_ttext").agg(F.map_from_entries(F.collect_list(F.struct("p", "l"))).alias("_m"))
        j = texts.join(per_text, ["_pkey", "_ttext"], "left")
        m = F.col("_m")
        start = F.struct(F.lit(1).alias("next"), F.array().cast(_EMPTY_HITS).alias("hits"), F.lit("").alias("rest"))

        def step(acc: Column, p: Column) -> Column:
            size = F.try_element_at(m, p)
            free = p >= acc["next"]
            take = free & size.isNotNull()
            return F.struct(
                F.when(take, p + size).otherwise(acc["next"]).alias("next"),
                F.when(take, F.concat(acc["hits"], F.array(F.struct(p.alias("p"), size.alias("l"))))).otherwise(acc["hits"]).alias("hits"),
                F.when(free & size.isNull(), F.concat(acc["rest"], F.substring(text, p, 1))).otherwise(acc["rest"]).alias("rest"),
            )

        scan = F.when(
            m.isNull() | (n == 0), F.struct(F.lit(1).alias("next"), F.array().cast(_EMPTY_HITS).alias("hits"), text.alias("rest"))
        ).otherwise(F.aggregate(F.sequence(F.lit(1), n), start, step))
        return j.select(
            "_pkey",
            "_ttext",
            F.transform(scan["hits"], lambda h: F.substring(text, h["p"], h["l"])).alias("_f"),
            F.nullif(scan["rest"], F.lit("")).alias("_l"),
        )

    def item_of(self, tokens: DataFrame, token_col: str) -> DataFrame:
        """Add ``token_item_cd``, the item code of each matched token (a broadcast join)."""
        j = tokens.join(self.items, (F.col("_pkey") == F.col("_mco")) & (fold_case(F.col(token_col)) == F.col("_tok")), "left")
        return j.drop("_mco", "_tok", "_tid")


def token_route(records: DataFrame, t: Tables, group: str = "COLOR", cell: str = "dial_color") -> DataFrame:
    """Split run-together colour text into dictionary tokens, left to right.

    ``TokenDictionary`` finds the tokens and the text left over; matched tokens
    are mapped back to items with a join on the token-to-item map.
    """
    d = TokenDictionary(t, group)
    rec = records.select("file_id", "line_no", "company_cd", clean(cell).alias("_text")).filter(
        F.col("_text").isNotNull()
    )
    rec = d.with_tokens(rec, F.col("_text"), "_found", "unmatched")
    scanned = rec.select("file_id", "line_no", "_pkey", "_found", "unmatched")
    hits = scanned.filter(F.size("_found") > 0).select(
        "file_id", "line_no", "_pkey", "unmatched", F.posexplode("_found").alias("_pos", "_token")
    )
    hits = d.item_of(hits, "_token")
    matched = hits.select(
        "file_id", "line_no", (F.col("_pos") + 1).cast("int").alias("token_seq"), F.col("token_item_cd").alias("g_item_cd"),
        "unmatched", F.lit("OK").alias("grade"), F.lit(None).cast("string").alias("reason"),
    )
    empty = scanned.filter(F.size("_found") == 0).select(
        "file_id", "line_no", F.lit(0).alias("token_seq"), F.lit(None).cast("string").alias("g_item_cd"), "unmatched",
        F.lit("WARN").alias("grade"), F.lit(COLOR_OUTPUT_EMPTY).alias("reason"),
    )
    return matched.unionByName(empty)


# ---------------------------------------------------------------- multi-value cells


def split_values(feed: DataFrame, cell: str, delimiter: str, seq_name: str, value_name: str) -> DataFrame:
    """One row per non-blank part of a delimited cell, numbered from 1 in order."""
    parts = F.filter(
        F.transform(F.split(F.col(cell), _quote(delimiter)), lambda p: F.nullif(utrim(p), F.lit(""))),
        lambda p: p.isNotNull(),
    )
    return (
        feed.filter(F.col(cell).isNotNull())
        .select("file_id", "line_no", F.posexplode(parts).alias("_pos", value_name))
        .select("file_id", "line_no", (F.col("_pos") + 1).cast("int").alias(seq_name), value_name)
    )


def _quote(delimiter: str) -> str:
    import re

    return re.escape(delimiter)


def single_value_reconcile(values: DataFrame) -> DataFrame:
    """Elect one value per record for a single-valued attribute; demote the rest to WARN.

    The best grade wins (OK before WARN), then the lowest sequence; NG values
    never win and stay NG. The window is per record, which is bounded by the
    number of values in one cell.
    """
    rank = F.when(F.col("grade") == "OK", 0).when(F.col("grade") == "WARN", 1)
    w = Window.partitionBy("file_id", "line_no").orderBy(F.asc_nulls_last(rank), "attr_seq")
    ranked = values.withColumn("_rn", F.row_number().over(w))
    elected = (F.col("_rn") == 1) & (F.col("grade") != "NG")
    return ranked.select(
        "file_id",
        "line_no",
        "attr_seq",
        elected.alias("elected"),
        F.when(F.col("grade") == "NG", F.lit("NG")).when(elected, F.col("grade")).otherwise(F.lit("WARN")).alias("grade"),
    )
