"""Person and place mentions: sentences, gazetteer matches, name recognition, facts, routing.

Grammar-based extraction is restated as set operations:

* sentences come from one ``posexplode`` per article (narrow);
* a place is found by joining each sentence token window with the gazetteer on the phrase's
  first stem (the gazetteer side is broadcast only after its size is checked), then comparing
  the whole window; overlapping matches are resolved per sentence;
* person names are found inside each sentence row with higher-order functions, so no per-word
  rows are ever shuffled;
* facts and routing are joins of the (small) name and place tables on the sentence key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.sizing import broadcast_if_small, lookup_values
from newsflow.functions.html import ustrip
from newsflow.functions.text import sentences, stem_tokens

SENTENCE_KEY = ["news_id", "sentence_no"]
MAX_FIRST_STEMS = 10_000  # first words of places that are looked up inside each sentence


def split_sentences(news: DataFrame) -> DataFrame:
    """``(news_id, sentence_no, sentence)`` for every article, numbered from 1."""
    return (news.select("news_id", F.posexplode(sentences(F.col("text"))).alias("pos", "sentence"))
            .select("news_id", (F.col("pos") + 1).cast("int").alias("sentence_no"), "sentence"))


def gazetteer_stems(phrases: DataFrame) -> DataFrame:
    """Gazetteer phrases with their stems, first stem and length in tokens."""
    return (phrases.select("phrase_id", F.col("phrase").alias("place"),
                           stem_tokens(F.col("phrase")).alias("stems"))
            .filter(F.size("stems") > 0)
            .select("phrase_id", "place", "stems", F.col("stems")[0].alias("first"),
                    F.size("stems").alias("n")))


def phrase_variants(phrases: DataFrame) -> DataFrame:
    """Gazetteer stems plus forms with a fleeting vowel dropped (рынок -> рынк, as in 'рынке').

    A phrase word whose stem ends in consonant + о/е/ё + consonant also matches without that
    vowel; a phrase of n words has at most 2^n variants, all under the same phrase_id.
    """
    fleeting = r"^(.*[^аеёиоуыэюя])[оеё]([^аеёиоуыэюяьй])$"
    options = F.transform(
        "stems", lambda st: F.array_distinct(F.array(st, F.regexp_replace(st, fleeting, "$1$2"))))
    product = F.aggregate(
        options, F.array(F.array().cast("array<string>")),
        lambda acc, opts: F.flatten(F.transform(acc, lambda a: F.transform(
            opts, lambda o: F.concat(a, F.array(o))))))
    return (gazetteer_stems(phrases)
            .select("phrase_id", "place", F.explode(product).alias("stems"))
            .select("phrase_id", "place", "stems", F.col("stems")[0].alias("first"),
                    F.size("stems").alias("n")))


def place_mentions(sents: DataFrame, phrases: DataFrame, max_phrase_rows: int = 1_000_000,
                   gazetteer: DataFrame | None = None) -> DataFrame:
    """Gazetteer matches in every sentence, in any inflection the stemmer folds.

    Returns ``(news_id, sentence_no, token_no, phrase_id, place, n, sentence)``; ``n`` is the
    match length in tokens. Per start the longest phrase wins, and a match starting inside
    one kept earlier in the sentence is dropped.
    """
    gaz = gazetteer if gazetteer is not None else gazetteer_stems(phrases)
    width = gaz.agg(F.max("n")).first()[0] or 1
    stemmed = sents.select(*SENTENCE_KEY, "sentence", stem_tokens(F.col("sentence")).alias("stems"))
    starts = F.transform("stems", lambda s, i: F.struct((i + 1).alias("token_no"), s.alias("first")))
    firsts = lookup_values(gaz.select("first").distinct().limit(MAX_FIRST_STEMS + 1), "first")
    if len(firsts) <= MAX_FIRST_STEMS:  # only tokens that can begin a match become rows
        starts = F.filter(starts, lambda x: x["first"].isin(firsts))
    windows = F.transform(starts, lambda x: F.struct(x["token_no"].alias("token_no"), x["first"].alias("first"),
                                                     F.slice(F.col("stems"), x["token_no"], width).alias("win")))
    # The outer form needs no filter for sentences without a start, which would stem each sentence twice.
    cands = (stemmed.select(*SENTENCE_KEY, "sentence", F.explode_outer(windows).alias("w"))
             .select(*SENTENCE_KEY, "sentence", "w.token_no", "w.first", "w.win"))
    matched = (cands.join(broadcast_if_small(gaz, max_phrase_rows), "first")
               .filter(F.slice("win", 1, F.col("n")) == F.col("stems"))
               .select(*SENTENCE_KEY, "sentence", "token_no", "phrase_id", "place", "n"))
    # Greedy left-to-right choice per sentence; a sentence holds few matches.
    order = F.struct(F.col("token_no"), (-F.col("n")).alias("neg_n"), "phrase_id", "place", "n")
    kept = F.expr("""aggregate(sort_array(ms), named_struct('end', 0, 'kept', slice(ms, 1, 0)),
                        (acc, m) -> if(m.token_no > acc.end,
                                       named_struct('end', m.token_no + m.n - 1,
                                                    'kept', concat(acc.kept, array(m))),
                                       acc),
                        acc -> acc.kept)""")
    return (matched.groupBy(*SENTENCE_KEY)
            .agg(F.collect_list(order).alias("ms"), F.first("sentence").alias("sentence"))
            .select(*SENTENCE_KEY, "sentence", F.explode(kept).alias("m"))
            .select(*SENTENCE_KEY, F.col("m.token_no").cast("int").alias("token_no"),
                    "m.phrase_id", "m.place", "m.n", "sentence"))


# Word classes inside a sentence: capitalised word, patronymic, initial, anything else.
_NAME_WORD = r"^\p{Lu}\p{Ll}+(?:-\p{Lu}?\p{Ll}+)*$"
_PATRONYMIC = r"(?:вич|вна|чна)$"
_INITIAL = r"^[^\p{L}\p{N}]*(\p{Lu}\.)[^\p{L}\p{N}]*$"

_NAMES_SQL = r"""
aggregate(
  sequence(1, size(cls)),
  named_struct('run', 0, 'ini', 0, 'names', slice(array(named_struct('start', 0, 'len', 0)), 1, 0)),
  (acc, i) -> named_struct(
    'run', if(cls[i - 1] = 'x', 0, if(i > 1 AND link[i - 2], acc.run + 1, 1)),
    'ini', if(cls[i - 1] = 'I', if(i > 1 AND link[i - 2], acc.ini + 1, 1), 0),
    'names', if(cls[i - 1] IN ('C', 'P') AND NOT link[i - 1]
                AND if(i > 1 AND link[i - 2], acc.run + 1, 1) >= 2,
                concat(acc.names, array(
                  if(acc.ini > 0,
                     named_struct('start', i - acc.ini, 'len', acc.ini + 1),
                     if(acc.run + 1 >= 3 AND cls[i - 2] = 'P',
                        named_struct('start', i - 2, 'len', 3),
                        named_struct('start', i - 1, 'len', 2))))),
                acc.names)),
  acc -> acc.names)
"""


def person_candidates(sents: DataFrame) -> DataFrame:
    """Person names of every sentence before the place-overlap check.

    Words are white-space separated with surrounding punctuation removed (an initial keeps its
    dot). A run is a maximal sequence of capitalised words and initials separated by exactly one
    space with no punctuation between them. A run of two or more that ends in a capitalised word
    gives one name: that word with the initials just before it; else the last three words when
    the second to last is a patronymic; else the last two words.
    Returns ``(news_id, sentence_no, word_no, person, tok_start, tok_len, sentence)`` where the
    token columns locate the name among the sentence's letter/digit runs.
    """
    # Only sentences with capital letters in two neighbouring words can hold a name.
    sents = sents.filter(F.col("sentence").rlike(r"\p{Lu}\S* \S*\p{Lu}"))
    words = F.regexp_extract_all(F.col("sentence"), F.lit(r"(\S+)(\s*)"), 1)
    seps = F.regexp_extract_all(F.col("sentence"), F.lit(r"(\S+)(\s*)"), 2)
    staged = sents.select(*SENTENCE_KEY, "sentence", words.alias("words"), seps.alias("seps"))

    def core(w):
        return F.when(w.rlike(_INITIAL), F.regexp_extract(w, _INITIAL, 1)) \
            .otherwise(F.regexp_replace(w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))

    def cls(c):
        """Class of a word by its core; only that of an initial ends in a dot."""
        return (F.when(c.endswith("."), "I").when(~c.rlike(_NAME_WORD), "x")
                .when(c.rlike(_PATRONYMIC), "P").otherwise("C"))

    def clean_left(w):
        return ~w.rlike(r"^[^\p{L}\p{N}]")

    def clean_right(w):
        return F.when(w.rlike(_INITIAL), ~w.rlike(r"\.[^\p{L}\p{N}]+$")) \
            .otherwise(~w.rlike(r"[^\p{L}\p{N}]$"))

    n = F.size("words")
    with_cls = staged.withColumn("cores", F.transform("words", core)).withColumn("cls", F.transform("cores", cls))
    link = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i < n)
        & (F.element_at("cls", i) != "x") & (F.element_at("cls", F.least(i + 1, n)) != "x")
        & (F.element_at("seps", i) == " ")
        & clean_right(F.element_at("words", i)) & clean_left(F.element_at("words", F.least(i + 1, n))))
    found = (with_cls.withColumn("link", link)
             .select(*SENTENCE_KEY, "sentence", "words", "cores",
                     F.explode(F.expr(_NAMES_SQL)).alias("m")))
    before = F.array_join(F.slice("words", 1, F.greatest(F.col("m.start") - 1, F.lit(0))), " ")
    person = F.array_join(F.slice("cores", F.col("m.start"), F.col("m.len")), " ")
    return found.select(
        *SENTENCE_KEY, F.col("m.start").cast("int").alias("word_no"), person.alias("person"),
        (F.size(F.regexp_extract_all(F.when(F.col("m.start") > 1, before).otherwise(F.lit("")),
                                     F.lit(r"[\p{L}\p{N}]+"), 0)) + 1).alias("tok_start"),
        F.size(F.regexp_extract_all(person, F.lit(r"[\p{L}\p{N}]+"), 0)).alias("tok_len"),
        "sentence")


def person_mentions(sents: DataFrame, places: DataFrame) -> DataFrame:
    """Person names that do not overlap a place match of the same sentence."""
    cands = person_candidates(sents).alias("c")
    p = places.select(*SENTENCE_KEY, "token_no", "n").alias("p")
    overlap = ((F.col("c.news_id") == F.col("p.news_id"))
               & (F.col("c.sentence_no") == F.col("p.sentence_no"))
               & (F.col("c.tok_start") <= F.col("p.token_no") + F.col("p.n") - 1)
               & (F.col("p.token_no") <= F.col("c.tok_start") + F.col("c.tok_len") - 1))
    return cands.join(p, overlap, "left_anti").select(*SENTENCE_KEY, "word_no", "person", "sentence")


def person_place_facts(names: DataFrame, places: DataFrame) -> DataFrame:
    """Each distinct (person, place) pair named in one sentence, in either order."""
    return (names.select(*SENTENCE_KEY, "person", "sentence")
            .join(places.select(*SENTENCE_KEY, "place"), SENTENCE_KEY)
            .dropDuplicates(SENTENCE_KEY + ["person", "place"])
            .select(*SENTENCE_KEY, "person", "place", "sentence"))


def single_entity_facts(names: DataFrame, places: DataFrame) -> DataFrame:
    """Sentences naming only persons (place NULL) or only places (person NULL)."""
    only_names = (names.join(places.select(*SENTENCE_KEY), SENTENCE_KEY, "left_anti")
                  .select(*SENTENCE_KEY, "person", F.lit(None).cast("string").alias("place"), "sentence"))
    only_places = (places.join(names.select(*SENTENCE_KEY), SENTENCE_KEY, "left_anti")
                   .select(*SENTENCE_KEY, F.lit(None).cast("string").alias("person"), "place", "sentence"))
    return only_names.unionByName(only_places).dropDuplicates(SENTENCE_KEY + ["person", "place"])


def extract_facts(names: DataFrame, places: DataFrame) -> DataFrame:
    """One fact per sentence: its first person and first place (either may be NULL)."""
    first_name = (names.groupBy(*SENTENCE_KEY)
                  .agg(F.min(F.struct("word_no", "person", "sentence")).alias("a")))
    first_place = (places.groupBy(*SENTENCE_KEY)
                   .agg(F.min(F.struct("token_no", "place", "sentence")).alias("b")))
    return (first_name.join(first_place, SENTENCE_KEY, "full_outer")
            .select(*SENTENCE_KEY, F.col("a.person").alias("person"), F.col("b.place").alias("place"),
                    F.coalesce("a.sentence", "b.sentence").alias("sentence")))


def route_mentions(facts: DataFrame) -> DataFrame:
    """A fact's sentence goes to the person list, the place list, or both."""
    kinds = F.array(
        F.when(F.col("person").isNotNull(), F.lit("person")),
        F.when(F.col("place").isNotNull(), F.lit("place")))
    return (facts.select(*SENTENCE_KEY, "sentence", F.explode(kinds).alias("kind"))
            .filter(F.col("kind").isNotNull())
            .select(*SENTENCE_KEY, "kind", "sentence"))


def place_mentions_any_form(sents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Place matches that also accept fleeting-vowel forms of the gazetteer words."""
    return place_mentions(sents, phrases, gazetteer=phrase_variants(phrases))


def mentions_of(news: DataFrame, phrases: DataFrame):
    """Sentences, place matches and names of the given articles, for callers that need several.

    The place matches feed both the name-overlap check and every consumer of the places, so
    they are checkpointed once (a small table, written to the session's checkpoint folder):
    both consumers then read the same rows and the matching is not recomputed.
    """
    sents = split_sentences(news)
    places = place_mentions(sents, phrases).checkpoint()
    names = person_mentions(sents, places)
    return sents, places, names


# Regular case forms of Russian names, as (lemma ending, form ending) pairs: the form is the
# lemma with that ending replaced. Adjectival names first (-ий, -ый, -ой, -ая), then feminine
# -а / -я, then -й / -ь, then names ending in a consonant (empty lemma ending).
NAME_CASE_ENDINGS = (
    ("ий", "ого"), ("ий", "ому"), ("ий", "им"), ("ий", "ом"),
    ("ый", "ого"), ("ый", "ому"), ("ый", "ым"), ("ый", "ом"),
    ("ой", "ого"), ("ой", "ому"), ("ой", "ым"), ("ой", "ом"),
    ("ая", "ой"), ("ая", "ую"),
    ("а", "ы"), ("а", "и"), ("а", "е"), ("а", "у"), ("а", "ой"), ("а", "ою"),
    ("я", "и"), ("я", "е"), ("я", "ю"), ("я", "ей"), ("я", "ею"),
    ("й", "я"), ("й", "ю"), ("й", "ем"), ("й", "е"),
    ("ь", "я"), ("ь", "ю"), ("ь", "ем"), ("ь", "е"),
    ("", "а"), ("", "у"), ("", "ом"), ("", "ым"), ("", "е"),
)


def name_forms(lemma: Column) -> Column:
    """Lower-case forms of a name: itself and its regular case forms.

    Names in -ых, -их, -о and -ко do not decline. A consonant-final rule applies only when the
    lemma ends in a consonant, and each vowel-final rule only to its own ending.
    """
    low = F.lower(lemma)
    forms = [low]
    for old, new in NAME_CASE_ENDINGS:
        if old:
            cond = low.endswith(old) & ~low.rlike(r"(?:ых|их)$")
            if old in ("а", "я"):
                cond = cond & ~low.endswith("ая")
            if old == "й":
                cond = cond & ~low.rlike(r"(?:ий|ый|ой)$")
            base = F.substr(low, F.lit(1), F.length(low) - len(old))
        else:
            cond = low.rlike(r"[бвгджзклмнпрстфхцчшщ]$")
            base = low
        forms.append(F.when(cond, F.concat(base, F.lit(new))))
    return F.array_compact(F.array_distinct(F.array(*forms)))


def name_dictionary(names: DataFrame, persons: DataFrame) -> DataFrame:
    """``(form, lemma, tracked)``: every written form of a known name and its dictionary form.

    Known names are the words of recognised full names plus the tracked surnames (as listed,
    first letter capitalised). A form that is a case form of another known name maps to that
    name rather than to itself (so 'Ольгой' maps to 'Ольга' once 'Ольга' is known).
    """
    seen = (names.select(F.explode(F.split("person", " ")).alias("lemma"))
            .filter(~F.col("lemma").rlike(r"^\p{Lu}\.$"))
            .distinct().withColumn("tracked", F.lit(False)))
    listed = (persons.filter(F.col("surname").isNotNull())
              .select(ustrip(F.col("surname")).alias("s")).filter(F.col("s") != "")
              .select(F.concat(F.upper(F.substring("s", 1, 1)), F.substring("s", 2, 1 << 20)).alias("lemma"),
                      F.lit(True).alias("tracked")))
    lemmas = (listed.unionByName(seen).groupBy("lemma").agg(F.max("tracked").alias("tracked")))
    forms = lemmas.select("lemma", "tracked", F.explode(name_forms(F.col("lemma"))).alias("form"))
    # Prefer a mapping to another name over the identity mapping; ties by the lemma.
    pick = F.min(F.struct((F.lower("lemma") == F.col("form")).alias("identity"), "lemma", "tracked"))
    return forms.groupBy("form").agg(pick.alias("p")).select(
        "form", F.col("p.lemma").alias("lemma"), F.col("p.tracked").alias("tracked"))


def person_names_any_form(sents: DataFrame, places: DataFrame, persons: DataFrame,
                          max_dictionary_rows: int = 5_000_000) -> DataFrame:
    """Person names in any case form, each with its dictionary form.

    Full names come from the capitalisation rules of ``person_mentions``; in addition a single
    capitalised word that is a form of a tracked surname is a name (so 'Харшумовой' and
    'Харшумова' both count), unless it lies inside a full name or a place. Every name word is
    mapped to its dictionary form through ``name_dictionary``, built from the corpus itself.
    Returns ``(news_id, sentence_no, word_no, person, form)``: ``person`` in dictionary form,
    ``form`` as written.
    """
    full = person_mentions(sents, places)
    dictionary = broadcast_if_small(name_dictionary(full, persons), max_dictionary_rows)
    words = F.regexp_extract_all(F.col("sentence"), F.lit(r"(\S+)(\s*)"), 1)
    cap = (sents.select(*SENTENCE_KEY, F.posexplode(words).alias("pos", "w"))
           .select(*SENTENCE_KEY, (F.col("pos") + 1).cast("int").alias("word_no"),
                   F.regexp_replace("w", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "").alias("written"))
           .filter(F.col("written").rlike(_NAME_WORD)))
    lone = (cap.join(dictionary.filter("tracked"), F.lower(cap["written"]) == dictionary["form"])
            .select(*SENTENCE_KEY, "word_no", F.col("written").alias("form"),
                    F.col("lemma").alias("person")))
    spans = full.select(*SENTENCE_KEY, F.col("word_no").alias("s"),
                        (F.col("word_no") + F.size(F.split("person", " ")) - 1).alias("e"))
    inside = ((F.col("l.news_id") == F.col("f.news_id")) & (F.col("l.sentence_no") == F.col("f.sentence_no"))
              & (F.col("l.word_no") >= F.col("f.s")) & (F.col("l.word_no") <= F.col("f.e")))
    lone = lone.alias("l").join(spans.alias("f"), inside, "left_anti")
    lone = person_mentions_overlap_free(lone, sents, places)
    parts = (full.select(*SENTENCE_KEY, "word_no", F.col("person").alias("form"),
                         F.posexplode(F.split("person", " ")).alias("i", "w"))
             .join(dictionary.select(F.col("form").alias("_f"), "lemma"),
                   F.lower(F.col("w")) == F.col("_f"), "left")
             .withColumn("lw", F.when(F.col("w").rlike(r"^\p{Lu}\.$"), F.col("w"))
                         .otherwise(F.coalesce("lemma", "w"))))
    # A surname written in -а/-я after a feminine first name is itself nominative (Ольга
    # Гуджурева), not a case form of a masculine surname.
    agree = F.expr("""transform(ws, (x, k) -> if(k = size(ws) - 1 AND size(ws) > 1
                                           AND ws[0].lw RLIKE '[ая]$' AND x.w RLIKE '[ая]$',
                                           x.w, x.lw))""")
    normal = (parts.groupBy(*SENTENCE_KEY, "word_no", "form")
              .agg(F.sort_array(F.collect_list(F.struct("i", "w", "lw"))).alias("ws"))
              .select(*SENTENCE_KEY, "word_no", "form", F.array_join(agree, " ").alias("person")))
    return normal.unionByName(lone.select(*SENTENCE_KEY, "word_no", "person", "form")) \
        .select(*SENTENCE_KEY, "word_no", "person", "form")


def person_mentions_overlap_free(lone: DataFrame, sents: DataFrame, places: DataFrame) -> DataFrame:
    """Drop single-word names that fall inside a place match (token positions compared)."""
    with_tok = (lone.join(sents.select(*SENTENCE_KEY, "sentence"), SENTENCE_KEY)
                .withColumn("tok", F.size(F.regexp_extract_all(
                    F.array_join(F.slice(F.regexp_extract_all("sentence", F.lit(r"(\S+)"), 1), 1,
                                         F.greatest(F.col("word_no") - 1, F.lit(0))), " "),
                    F.lit(r"[\p{L}\p{N}]+"), 0)) + 1)
                .drop("sentence"))
    p = places.select(*SENTENCE_KEY, "token_no", "n").alias("p")
    cond = ((F.col("c.news_id") == F.col("p.news_id")) & (F.col("c.sentence_no") == F.col("p.sentence_no"))
            & (F.col("c.tok") >= F.col("p.token_no")) & (F.col("c.tok") <= F.col("p.token_no") + F.col("p.n") - 1))
    return with_tok.alias("c").join(p, cond, "left_anti").drop("tok")


# Result SQL (DuckDB dialect, RE2) for sentence splitting. RE2 has no look-behind, so the dot
# of 'им.' and of an initial is masked by two passes of a pattern that consumes the preceding
# character (the second pass catches initials written without a space, such as 'А.Б.').
_KEEP_DOT_SQL = r"""regexp_replace(regexp_replace(coalesce(text, ''),
    '(^|[^\p{L}\p{N}])((?i:им)|\p{Lu})\.', '\1\2' || chr(57344), 'g'),
    '(^|[^\p{L}\p{N}])((?i:им)|\p{Lu})\.', '\1\2' || chr(57344), 'g')"""

SPLIT_SENTENCES_SQL = r"""
WITH s AS (
  SELECT news_id,
         list_filter(
           list_transform(regexp_extract_all(""" + _KEEP_DOT_SQL + r""", '[^.!?]*[.!?]+|[^.!?]+'),
             lambda p: regexp_replace(replace(p, chr(57344), '.'),
               '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')),
           lambda p: p <> '') AS ss
  FROM news)
SELECT news_id, CAST(i AS INTEGER) AS sentence_no, ss[i] AS sentence
FROM (SELECT news_id, ss, unnest(range(1, len(ss) + 1)) AS i FROM s)
"""


def _stem_sql(token: str) -> str:
    from newsflow.functions.text import STEM_ENDINGS
    endings = "|".join(sorted(STEM_ENDINGS, key=len, reverse=True))
    return rf"regexp_replace({token}, '^([\p{{L}}\p{{N}}]{{2,}}?)(?:{endings})$', '\1')"


def _stems_sql(text: str) -> str:
    return (rf"list_transform(regexp_extract_all(replace(lower({text}), 'ё', 'е'), '[\p{{L}}\p{{N}}]+'), "
            f"lambda t: {_stem_sql('t')})")


PLACE_MENTIONS_SQL = ("WITH sents AS (" + SPLIT_SENTENCES_SQL + "),\n"
                      "st AS (SELECT news_id, sentence_no, " + _stems_sql("sentence") + " AS stems FROM sents),\n"
                      "gaz AS (SELECT phrase_id, phrase AS place, " + _stems_sql("phrase") + " AS ps FROM place_phrases),\n"
                      + r"""pos AS (SELECT news_id, sentence_no, stems, unnest(range(1, len(stems) + 1)) AS i FROM st),
cand AS (
  SELECT p.news_id, p.sentence_no, p.i AS token_no, g.phrase_id, g.place, len(g.ps) AS n
  FROM pos p JOIN gaz g ON len(g.ps) > 0 AND p.stems[p.i] = g.ps[1]
                         AND p.stems[p.i:p.i + len(g.ps) - 1] = g.ps),
grp AS (
  SELECT news_id, sentence_no,
         list({'token_no': token_no, 'n': n, 'phrase_id': phrase_id, 'place': place}
              ORDER BY token_no, n DESC, phrase_id) AS ms
  FROM cand GROUP BY 1, 2),
kept AS (
  SELECT news_id, sentence_no,
         unnest(list_reduce(ms, lambda acc, m: CASE WHEN m.token_no > acc.e
                  THEN {'e': m.token_no + m.n - 1, 'kept': list_append(acc.kept, m)} ELSE acc END,
                {'e': 0::BIGINT,
                 'kept': []::STRUCT(token_no BIGINT, n BIGINT, phrase_id BIGINT, place VARCHAR)[]}).kept) AS m
  FROM grp)
SELECT news_id, sentence_no, CAST(m.token_no AS INTEGER) AS token_no, m.phrase_id, m.place FROM kept
""")


_INITIAL_RE = r"'[^\p{L}\p{N}]*(\p{Lu}\.)[^\p{L}\p{N}]*'"
_NAME_RE = r"'\p{Lu}\p{Ll}+(?:-\p{Lu}?\p{Ll}+)*'"


def _core_sql(w: str) -> str:
    return (f"CASE WHEN regexp_full_match({w}, {_INITIAL_RE}) THEN regexp_extract({w}, {_INITIAL_RE}, 1) "
            rf"ELSE regexp_replace({w}, '^[^\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+$', '', 'g') END")


def _class_sql(w: str, c: str) -> str:
    return (f"CASE WHEN regexp_full_match({w}, {_INITIAL_RE}) THEN 'I' "
            f"WHEN regexp_full_match({c}, {_NAME_RE}) AND regexp_matches({c}, '(?:вич|вна|чна)$') THEN 'P' "
            f"WHEN regexp_full_match({c}, {_NAME_RE}) THEN 'C' ELSE 'x' END")


def _right_clean_sql(w: str) -> str:
    return (f"CASE WHEN regexp_full_match({w}, {_INITIAL_RE}) "
            rf"THEN NOT regexp_matches({w}, '\.[^\p{{L}}\p{{N}}]+$') "
            rf"ELSE NOT regexp_matches({w}, '[^\p{{L}}\p{{N}}]$') END")


PERSON_MENTIONS_SQL = ("WITH places AS (" + PLACE_MENTIONS_SQL + "),\n"
                       "sents AS (" + SPLIT_SENTENCES_SQL + "),\n"
                       "gaz_len AS (SELECT phrase_id, len(" + _stems_sql("phrase") + ") AS n FROM place_phrases),\n"
                       + r"""ws AS (
  SELECT news_id, sentence_no,
         regexp_extract_all(sentence, '(\S+)(\s*)', 1) AS words,
         regexp_extract_all(sentence, '(\S+)(\s*)', 2) AS seps
  FROM sents),
cw AS (SELECT *, list_transform(words, lambda w: """ + _core_sql("w") + r""") AS cores FROM ws),
cl AS (SELECT *, list_transform(range(1, len(words) + 1), lambda i: """
                       + _class_sql("words[i]", "cores[i]") + r""") AS cls FROM cw),
lk AS (
  SELECT *, list_transform(range(1, len(words) + 1), lambda i:
           i < len(words) AND cls[i] <> 'x' AND cls[i + 1] <> 'x' AND seps[i] = ' '
           AND (""" + _right_clean_sql("words[i]") + r""")
           AND NOT regexp_matches(words[i + 1], '^[^\p{L}\p{N}]')) AS link
  FROM cl),
found AS (
  SELECT news_id, sentence_no, words, cores,
         unnest(list_reduce(range(1, len(words) + 1), lambda acc, i: {
           'run': CASE WHEN cls[i] = 'x' THEN 0 WHEN i > 1 AND link[i - 1] THEN acc.run + 1 ELSE 1 END,
           'ini': CASE WHEN cls[i] = 'I' THEN (CASE WHEN i > 1 AND link[i - 1] THEN acc.ini + 1 ELSE 1 END)
                       ELSE 0 END,
           'names': CASE WHEN cls[i] IN ('C', 'P') AND NOT link[i]
                              AND (CASE WHEN i > 1 AND link[i - 1] THEN acc.run + 1 ELSE 1 END) >= 2
                         THEN list_append(acc.names,
                              CASE WHEN acc.ini > 0 THEN {'s': i - acc.ini, 'l': acc.ini + 1}
                                   WHEN acc.run + 1 >= 3 AND cls[i - 1] = 'P' THEN {'s': i - 2, 'l': 3::BIGINT}
                                   ELSE {'s': i - 1, 'l': 2::BIGINT} END)
                         ELSE acc.names END},
           {'run': 0::BIGINT, 'ini': 0::BIGINT, 'names': []::STRUCT(s BIGINT, l BIGINT)[]}).names) AS m
  FROM lk WHERE len(words) > 0),
named AS (
  SELECT news_id, sentence_no, CAST(m.s AS INTEGER) AS word_no,
         array_to_string(cores[m.s:m.s + m.l - 1], ' ') AS person,
         len(regexp_extract_all(array_to_string(words[1:m.s - 1], ' '), '[\p{L}\p{N}]+')) + 1 AS tok_start
  FROM found),
spans AS (
  SELECT *, tok_start + len(regexp_extract_all(person, '[\p{L}\p{N}]+')) - 1 AS tok_end FROM named)
SELECT s.news_id, s.sentence_no, s.word_no, s.person FROM spans s
WHERE NOT EXISTS (
  SELECT 1 FROM places p JOIN gaz_len g ON g.phrase_id = p.phrase_id
  WHERE p.news_id = s.news_id AND p.sentence_no = s.sentence_no
    AND s.tok_start <= p.token_no + g.n - 1 AND p.token_no <= s.tok_end)
""")

_FACT_CTES = ("WITH names AS (" + PERSON_MENTIONS_SQL + "),\nplaces AS (" + PLACE_MENTIONS_SQL
              + "),\nsents AS (" + SPLIT_SENTENCES_SQL + "),\n")

EXTRACT_FACTS_SQL = _FACT_CTES + """
fn AS (SELECT news_id, sentence_no, arg_min(person, word_no) AS person FROM names GROUP BY 1, 2),
fp AS (SELECT news_id, sentence_no, arg_min(place, token_no) AS place FROM places GROUP BY 1, 2),
k AS (SELECT news_id, sentence_no FROM fn UNION SELECT news_id, sentence_no FROM fp)
SELECT k.news_id, k.sentence_no, fn.person, fp.place, s.sentence
FROM k LEFT JOIN fn USING (news_id, sentence_no) LEFT JOIN fp USING (news_id, sentence_no)
JOIN sents s USING (news_id, sentence_no)
"""

PERSON_PLACE_FACTS_SQL = _FACT_CTES + """
pairs AS (SELECT DISTINCT n.news_id, n.sentence_no, n.person, p.place
          FROM names n JOIN places p USING (news_id, sentence_no))
SELECT pairs.news_id, pairs.sentence_no, person, place, s.sentence
FROM pairs JOIN sents s USING (news_id, sentence_no)
"""

SINGLE_ENTITY_FACTS_SQL = _FACT_CTES + """
only_names AS (
  SELECT DISTINCT news_id, sentence_no, person, NULL::VARCHAR AS place FROM names n
  WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.news_id = n.news_id AND p.sentence_no = n.sentence_no)),
only_places AS (
  SELECT DISTINCT news_id, sentence_no, NULL::VARCHAR AS person, place FROM places p
  WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.news_id = p.news_id AND n.sentence_no = p.sentence_no)),
u AS (SELECT * FROM only_names UNION ALL SELECT * FROM only_places)
SELECT u.news_id, u.sentence_no, person, place, s.sentence FROM u JOIN sents s USING (news_id, sentence_no)
"""

ROUTE_MENTIONS_SQL = ("WITH facts AS (" + EXTRACT_FACTS_SQL + ")\n"
                      "SELECT news_id, sentence_no, 'person' AS kind, sentence FROM facts WHERE person IS NOT NULL\n"
                      "UNION ALL\n"
                      "SELECT news_id, sentence_no, 'place' AS kind, sentence FROM facts WHERE place IS NOT NULL\n")
