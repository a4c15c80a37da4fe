"""Rule-based license detection using only built-in Spark SQL functions.

As a prefilter, each document's tokens are intersected once with the keywords of all rules, and a rule is evaluated
only if all of its keywords are present. Most documents therefore skip rule matching entirely. Document text is never
shuffled: only the detections are, so that window functions can resolve overlaps.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from heliosweep.functions.sql import array, double, named, text
from heliosweep.llm.license_rules import RULES, Rule
from heliosweep.llm.texts import DOCUMENT_KEY_COLUMNS, document_key

# A token is a run of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_KEYWORDS_PER_RULE = 3
_DOCUMENT_WINDOW = f"PARTITION BY {', '.join(DOCUMENT_KEY_COLUMNS)}"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect licenses and return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` per input row.

    Each detection holds its token offsets ``start`` (inclusive) and ``end`` (exclusive), the ``rule`` index, that
    rule's ``label``, ``confidence`` and ``is_base``, and the matched ``words``. ``is_suppressed`` is true if it
    overlaps a higher-priority detection or is contained in one of equal priority; for identical spans, the earlier
    rule wins. ``labels`` holds the sorted, distinct labels of unsuppressed and base detections. ``score`` is the
    highest confidence among unsuppressed detections, or 0 if there are none.

    Text may be of any length, and null text is treated as empty. IDs may be null or non-unique, and duplicate rows
    get identical results.
    """
    detections = _with_suppression(
        _match_rules(_with_candidate_rules(docs, rules), rules), rules
    )
    detection_struct = (
        "struct(start, end, rule, label, confidence, is_base, is_suppressed, words)"
    )
    summary = detections.groupBy(*DOCUMENT_KEY_COLUMNS, "n_words", "copies").agg(
        *named(
            detections=f"sort_array(collect_list(if(start IS NULL, NULL, {detection_struct})))",
            labels="sort_array(collect_set(if(is_base OR NOT is_suppressed, label, NULL)))",
            score="coalesce(max(if(is_suppressed, NULL, confidence)), 0D)",
        )
    )
    exploded = summary.selectExpr("*", "explode(sequence(1L, copies))")
    return exploded.select("doc_id", "n_words", "detections", "labels", "score")


def select_prefilter_keywords(rules: Sequence[Rule]) -> list[list[str]]:
    """Return each rule's prefilter keywords, preferring those shared by the fewest rules, then the longest."""
    rule_counts = Counter(keyword for rule in rules for keyword in rule.keywords)
    ranked = (
        sorted(rule.keywords, key=lambda word: (rule_counts[word], -len(word), word))
        for rule in rules
    )
    return [keywords[:_KEYWORDS_PER_RULE] for keywords in ranked]


def _with_candidate_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rules that pass the prefilter as ``candidates`` and, if any do, the normalized text as ``spaced``."""
    rules_by_keyword = defaultdict(list)
    keywords = set()
    for rule_id, (first, *others) in enumerate(select_prefilter_keywords(rules)):
        rules_by_keyword[first].append(
            f"struct({rule_id} AS rule, CAST({array(map(text, others))} AS array<string>) AS others)"
        )
        keywords.update([first, *others])
    index = f"map({', '.join(f'{text(keyword)}, {array(entries)}' for keyword, entries in rules_by_keyword.items())})"
    index_hits = (
        f"flatten(array_compact(transform(present, keyword -> {index}[keyword])))"
    )
    candidates = f"filter({index_hits}, entry -> forall(entry.others, word -> array_contains(present, word))).rule"
    lowercased = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    normalized = (
        "if(size(candidates) > 0, concat(' ', array_join(words, ' '), ' '), NULL)"
    )
    return (
        docs.select(
            *document_key(),
            *named(words=f"regexp_extract_all({lowercased}, r'{_WORD_PATTERN}', 0)"),
        )
        .select(
            "*",
            *named(
                present=f"array_intersect(words, {array(map(text, sorted(keywords)))})"
            ),
        )
        .select("*", *named(candidates=candidates))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "candidates",
            *named(n_words="bigint(size(words))", spaced=normalized),
        )
    )


def _match_rules(candidates: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match, plus at least one row with a null ``start`` for every document.

    The text is split before each match of a rule. Every token is preceded by one space, so a match's token offset is
    the number of spaces in the preceding segments. Angle brackets never occur in tokens, so they are safe delimiters.
    """
    patterns = array(text(f" (?:{rule.pattern})(?= )") for rule in rules)
    metadata = array(
        f"struct({text(rule.label) if rule.label else 'string(NULL)'} AS label, {rule.priority} AS priority,"
        f" {double(rule.confidence)} AS confidence, {rule.is_base} AS is_base)"
        for rule in rules
    )
    delimited = f"regexp_replace(spaced, {patterns}[rule], '<$0>')"
    segments = (
        candidates.selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "n_words",
            "spaced",
            "explode_outer(candidates) AS rule",
        )
        .selectExpr("*", f"posexplode_outer(split({delimited}, '<')) AS (no, piece)")
        .select(
            "*",
            *named(
                advance=_count_words("piece"),
                words="if(no > 0, substring_index(piece, '>', 1), NULL)",
            ),
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS, "n_words", "rule", "no", "advance", "words")
        .agg(*named(copies="count(*)"))
        .repartition(*DOCUMENT_KEY_COLUMNS)
    )
    offset = f"sum(advance) OVER ({_DOCUMENT_WINDOW}, rule ORDER BY no) - advance"
    return (
        segments.select(
            "*",
            *named(
                start=f"if(no > 0, {offset}, NULL)",
                facts=f"if(no > 0, {metadata}[rule], NULL)",
            ),
        )
        .select("*", "facts.*", *named(end=f"start + {_count_words('words')}"))
        .withColumn("words", *named(words="ltrim(words)"))
    )


def _with_suppression(detections: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``is_suppressed`` using per-priority running min/max offsets over ascending and descending windows."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    asc_window = f"OVER ({_DOCUMENT_WINDOW} ORDER BY start, end DESC, rule {frame})"
    desc_window = (
        f"OVER ({_DOCUMENT_WINDOW} ORDER BY start DESC, end, rule DESC {frame})"
    )
    cases = " ".join(
        f"""WHEN {priority} THEN max(if(priority = {priority}, end, NULL)) {asc_window} >= end
                           OR max(if(priority > {priority}, end, NULL)) {asc_window} > start
                           OR min(if(priority > {priority}, start, NULL)) {desc_window} < end"""
        for priority in sorted({rule.priority for rule in rules})
    )
    return detections.select(
        "*", *named(is_suppressed=f"coalesce(CASE priority {cases} END, false)")
    )


def _count_words(column: str) -> str:
    return f"bigint(octet_length({column}) - octet_length(replace({column}, ' ')))"
