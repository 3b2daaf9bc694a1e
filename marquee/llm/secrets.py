"""Credentials in text, told apart from shared examples by how many owners have them, and from
plain words by what they are made of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What looks like a credential: kind, pattern, the group that holds its value, least length.
KINDS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)

#: A kind for values that stand alone elsewhere in a text that gives them away, and what may be one.
ALONE, _ALONE = "alone", r"[A-Za-z0-9+/_.=-]{7,}[A-Za-z0-9+/_=-]"

SPAN = "array<struct<start:bigint,`end`:bigint,kind:int,value:string>>"


def _starts(pieces: Column, matches: Column) -> Column:
    """Where each match begins, from the text around the matches."""
    step = F.zip_with(F.slice(pieces, F.lit(1), F.size(matches)), matches, lambda p, m: F.struct(F.length(p).alias("gap"), F.length(m).alias("own")))
    zero = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<bigint>").alias("starts"))
    return F.aggregate(
        step, zero,
        lambda a, s: F.struct((a["at"] + s["gap"] + s["own"]).alias("at"), F.concat(a["starts"], F.array(a["at"] + s["gap"])).alias("starts")),
    )["starts"]


def _spans(text: Column, matches: Column, kind: int) -> Column:
    _, pattern, group, least = (*KINDS, (ALONE, _ALONE, 0, 8))[kind]
    value = (lambda m: F.regexp_extract(m, pattern, group)) if group else (lambda m: m)
    spans = F.zip_with(
        _starts(F.split(text, pattern, -1), matches), matches,
        lambda start, m: F.struct(start.alias("start"), (start + F.length(m)).alias("end"), F.lit(kind).alias("kind"), value(m).alias("value")),
    )
    return F.when(F.size(matches) > 0, F.filter(spans, lambda s: F.length(s["value"]) >= least)).otherwise(F.array().cast(SPAN))


def find_candidates(documents: DataFrame) -> DataFrame:
    """``documents`` with ``candidates``: every span that looks like a credential.

    Matches of a kind never overlap and are found from the left; those whose value is too short
    are dropped. Positions count code points from 0, the end exclusive. ``kind`` is the place in
    ``KINDS``; spans are in order of their start, then kind. A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.withColumns({f"_matches{i}": F.regexp_extract_all(text, F.lit(k[1]), F.lit(0)) for i, k in enumerate(KINDS)})
    spans = F.sort_array(F.concat(*(_spans(text, F.col(f"_matches{i}"), i) for i in range(len(KINDS)))))
    return found.withColumn("candidates", spans).drop(*(f"_matches{i}" for i in range(len(KINDS))))


def _standing_alone(found: DataFrame) -> Column:
    """Spans outside the ``candidates`` of a text that hold the value of one of them and no sign more."""
    text = F.when(F.size("candidates") > 0, F.col("text")).otherwise("")
    inside = lambda s: F.exists("candidates", lambda c: (c["start"] <= s["start"]) & (s["end"] <= c["end"]))
    spans = _spans(text, F.regexp_extract_all(text, F.lit(_ALONE), F.lit(0)), len(KINDS))
    return F.filter(spans, lambda s: F.array_contains(F.transform("candidates", lambda c: c["value"]), s["value"]) & ~inside(s))


def looks_live(value: Column) -> Column:
    """Whether a value is made up like a credential, not like a word, a name or a filler.

    It mixes letters with digits, or is long and mixes capitals, small letters and as many
    different signs as chance gives. Its signs vary: 1.5 bits of entropy each at least, and 4
    where there are no digits.
    """
    size = F.length(value)
    share = lambda sign: (size - F.length(F.replace(value, sign, F.lit("")))) / size
    signs = F.array_distinct(F.filter(F.split(value, ""), lambda sign: sign != ""))
    entropy = F.aggregate(signs, F.lit(0.0), lambda bits, sign: bits - share(sign) * F.log2(share(sign)))
    digits = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (entropy >= 1.5)
    return digits | (value.rlike("[A-Z]") & value.rlike("[a-z]") & (size >= 20) & (entropy >= 4))


def ownership(candidates: DataFrame, shared_by: int = 3) -> DataFrame:
    """``(hash, repositories, owners, shared)`` of each credential in ``candidates``.

    ``candidates`` has ``repository``, ``owner`` and the array ``candidates``. A value that at
    least ``shared_by`` owners have is a copied example. Rows are first
    reduced to one for each value and owner, so no widely copied value meets in one task.
    """
    each = candidates.select("repository", "owner", F.explode("candidates").alias("c"))
    each = each.select("repository", "owner", F.xxhash64("c.value").alias("hash"))
    by_owner = each.groupBy("hash", "owner", "repository").count().groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    totals = by_owner.groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    return totals.withColumn("shared", F.col("owners") >= shared_by)


def scan_secrets(documents: DataFrame, owner: str = "source", repository: str = "doc_id", shared_by: int = 3) -> DataFrame:
    """Every row's credentials: ``doc_id``, ``candidates``, and how many are ``live`` or ``shared``.

    ``live`` holds the distinct values that look live and that fewer than ``shared_by`` owners
    have, and ``alone`` the spans where such a value also stands by itself in the text. ``text_hash`` tells rows that share an id apart.
    A missing owner or repository counts as one of its own. The short list of candidates is
    checkpointed, so texts are searched once and never shuffled. Repeated rows each give a row.
    """
    columns = [F.col("doc_id"), F.col(owner).alias("owner"), F.col(repository).alias("repository"), F.col("candidates"), F.xxhash64("text").alias("text_hash")]
    found = find_candidates(documents.select(*dict.fromkeys(["doc_id", "text", owner, repository])))
    found = found.select(*columns, _standing_alone(found).alias("alone")).checkpoint()
    found = found.withColumn("row", F.monotonically_increasing_id())
    known = ownership(found, shared_by).select("hash", "shared")
    each = found.select("row", F.explode("candidates.value").alias("value")).withColumn("hash", F.xxhash64("value"))
    live = ~F.col("shared") & F.col("looks_live")
    judged = each.withColumn("looks_live", looks_live(F.col("value"))).join(known, "hash").groupBy("row").agg(
        F.collect_set(F.when(live, F.col("value"))).alias("live"),
        F.count_if("shared").alias("n_shared"), F.count_if(live).alias("n_live"),
    )
    judged = found.join(judged, "row", "left").withColumn("live", F.coalesce("live", F.array().cast("array<string>")))
    return judged.select(
        "doc_id", "text_hash", "candidates", "live", F.filter("alone", lambda s: F.array_contains("live", s["value"])).alias("alone"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_live", "n_shared")),
    )


def secret_report(documents: DataFrame, owner: str = "source", repository: str = "doc_id", shared_by: int = 3) -> DataFrame:
    """One row for every row of ``documents``: what looks like a credential in it, and where.

    ``spans`` lists the candidates as ``kind:start:end``, and with the kind ``alone`` the other
    places where one of their live-looking values stands. ``base_sha256`` is a digest of the
    candidates only. Null and empty texts have no spans; repeated rows each give a row.
    """
    names = F.array(*(F.lit(k) for k in (*(k[0] for k in KINDS), ALONE)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("candidates", lambda s: s["kind"] == kind)).cast("long")
    count = [of_kind(i).alias(f"n_{k[0]}") for i, k in enumerate(KINDS)]
    found = scan_secrets(documents, owner, repository, shared_by)
    return found.select(
        "doc_id", *count, F.sha2(listed(F.col("candidates")), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("candidates", "alone"))).alias("spans"), "n_live", "n_shared",
    )


def _without(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` in place of each of the ``spans``, which are in order of their start.

    Spans that overlap are replaced as one.
    """
    part = lambda start, end: F.substring(text, start.cast("int") + 1, (end - start).cast("int"))
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    return F.aggregate(
        spans, begin,
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when((s["start"] < a["at"]), a["out"]).otherwise(F.concat(a["out"], part(a["at"], s["start"]), F.lit(mark))).alias("out"),
        ),
        lambda a: F.concat(a["out"], part(a["at"], F.length(text).cast("bigint"))),
    )


def redact_secrets(documents: DataFrame, owner: str = "source", shared_by: int = 3, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with live-looking credentials replaced by ``mark``; shared examples stay.

    Places where such a value stands alone change too, but not longer words that hold the same
    signs. Columns stay as they are, ``n_chars`` follows the new text.
    """
    found = scan_secrets(documents, owner, shared_by=shared_by).where("n_live > 0")
    own = F.concat(F.filter("candidates", lambda s: F.array_contains("live", s["value"])), F.col("alone"))
    own = F.transform(own, lambda s: F.struct((s["end"] - F.length(s["value"])).alias("start"), s["end"].alias("end")))
    spans = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.sort_array(own).alias("_spans"))
    spans = spans.groupBy("_id", "_hash").agg(F.max("_spans").alias("_spans"))
    same = documents["doc_id"].eqNullSafe(spans["_id"]) & (F.xxhash64(documents["text"]) == spans["_hash"])
    joined = documents.join(spans, same, "left")
    text = F.when(spans["_spans"].isNull(), documents["text"]).otherwise(_without(documents["text"], spans["_spans"], mark))
    return joined.select(*_with_text(documents, text))


def _with_text(documents: DataFrame, text: Column) -> list[Column]:
    """The columns of ``documents`` with another text, and its length where they keep one."""
    changed = {"text": text, "n_chars": F.when(documents["text"].isNotNull(), F.length(text).cast("long")).otherwise(documents["n_chars"]) if "n_chars" in documents.columns else None}
    return [changed[c].alias(c) if c in changed else documents[f"`{c}`"] for c in documents.columns]
