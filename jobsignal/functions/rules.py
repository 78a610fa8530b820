"""Compile a :class:`~jobsignal.vocabulary.Vocabulary` into Spark columns.

Skill extraction and both label cascades become ordinary expressions
(``rlike``, ``arrays_overlap``, ``CASE``), evaluated inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsignal.functions.patterns import (
    FOLD_SOURCE,
    FOLD_TARGET,
    alternation,
    required_literal,
    to_java,
    to_java_lowered,
)
from jobsignal.vocabulary import DEFAULT_VOCABULARY, Cascade, Vocabulary


def folded_lower(text: Column) -> Column:
    """Lower-cased text for literal prefilters, with characters that case
    folding equates to ASCII letters (long s, Kelvin sign, dotted I, ...)
    mapped first, so a prefilter never rejects what the regex accepts."""
    return F.lower(F.translate(text, FOLD_SOURCE, FOLD_TARGET))


def _guarded_match(text: Column, lowered: Column, patterns: tuple[str, ...], ignore_case: bool) -> Column:
    """True when any pattern matches; each checked behind a cheap literal test.

    Ignore-case patterns run case-sensitively on the folded, lower-cased text
    where they allow it (see :func:`to_java_lowered`), which lets the regex
    engine skip ahead to its literal.
    """
    tests = []
    for p in patterns:
        lit = required_literal(p)
        fast = to_java_lowered(p) if ignore_case else None
        if fast is not None:
            hit = F.regexp_like(lowered, F.lit(fast))
        else:
            hit = F.regexp_like(text, F.lit(to_java(p, ignore_case=ignore_case)))
        if lit:
            pre = lowered.contains(lit.lower()) if ignore_case else text.contains(lit)
            hit = pre & hit
        tests.append(hit)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def skill_array(text: Column, vocab: Vocabulary = DEFAULT_VOCABULARY, lowered: Column | None = None) -> Column:
    """Skills found in ``text`` without the context-gated one, dictionary order.

    ``lowered`` is :func:`folded_lower` of ``text``; pass it as a column
    computed once per row, since every skill's prefilter reads it.
    """
    lowered = folded_lower(text) if lowered is None else lowered
    hits = []
    for s in vocab.skills:
        if s.name == vocab.go.skill:
            continue
        tests = []
        if s.patterns:
            tests.append(_guarded_match(text, lowered, s.patterns, True))
        if s.case_sensitive:
            tests.append(_guarded_match(text, lowered, s.case_sensitive, False))
        cond = tests[0] if len(tests) == 1 else tests[0] | tests[1]
        hits.append(F.when(cond, F.lit(s.name)))
    return F.array_compact(F.array(*hits))


def gated_skill(text: Column, found: Column, vocab: Vocabulary = DEFAULT_VOCABULARY,
                lowered: Column | None = None) -> Column:
    """Whether the context-gated skill (Go) counts: its unambiguous spelling,
    or its bare spelling together with one of its context skills."""
    go = vocab.go
    lowered = folded_lower(text) if lowered is None else lowered
    unambiguous = lowered.contains("golang") & F.regexp_like(text, F.lit(to_java(go.unambiguous)))
    bare = text.contains(go.skill) & F.regexp_like(text, F.lit(to_java(go.bare)))
    context = F.arrays_overlap(found, F.array(*[F.lit(s) for s in sorted(go.context_skills)]))
    return F.coalesce(unambiguous | (bare & context), F.lit(False))


def extract_skills(text: Column, vocab: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Each dictionary skill with a matching pattern, once, in dictionary
    order with the context-gated skill last; null or '' gives []."""
    found = skill_array(text, vocab)
    return F.concat(found, F.when(gated_skill(text, found, vocab), F.array(F.lit(vocab.go.skill))).otherwise(F.array().cast("array<string>")))


def title_stage(text: Column, cascade: Cascade) -> Column:
    """First rule (in priority order) with a pattern matching ``text``, else null."""
    expr = None
    for rule in cascade.rules:
        cond = F.regexp_like(text, F.lit(alternation(rule.patterns, ignore_case=True)))
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    return expr


def signal_stage(skills: Column, cascade: Cascade) -> Column:
    """First signal set (in its own order) sharing a skill with ``skills``, else null."""
    expr = None
    for label, signal in cascade.signals:
        cond = F.coalesce(F.arrays_overlap(skills, F.array(*[F.lit(s) for s in sorted(signal)])), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


STAGES = ("title", "skills", "tags", "default")


def cascade_columns(title_text: Column, tags_text: Column, skills: Column, cascade: Cascade) -> tuple[Column, Column]:
    """The label and the stage that decided it.

    Any title match beats every skill signal, any signal beats the tags; the
    default applies when nothing matched.
    """
    by_title = title_stage(title_text, cascade)
    by_skills = signal_stage(skills, cascade)
    by_tags = title_stage(tags_text, cascade)
    label = F.coalesce(by_title, by_skills, by_tags, F.lit(cascade.default))
    stage = (
        F.when(by_title.isNotNull(), F.lit("title"))
        .when(by_skills.isNotNull(), F.lit("skills"))
        .when(by_tags.isNotNull(), F.lit("tags"))
        .otherwise(F.lit("default"))
    )
    return label, stage


def category_of(skill: Column, vocab: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Category of a skill from the dictionary, null for an unknown name.

    The dictionary is rule data of fixed size, so the lookup is a literal map
    evaluated in place rather than a join.
    """
    pairs = []
    for name, cat in vocab.categories().items():
        pairs += [F.lit(name), F.lit(cat)]
    return F.try_element_at(F.create_map(*pairs), skill) if pairs else F.lit(None).cast("string")
