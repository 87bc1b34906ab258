"""Removing boilerplate: lines whose template recurs across documents.

Lines are parsed as log messages are in He et al., "Drain: An Online Log Parsing Approach with Fixed
Depth Tree" (2017), but by grouping, so that their order plays no part:

1. Tokens with a digit become the variable field ``<*>``.
2. A tree of fixed depth leads by token count, then by leading tokens, to a leaf.
3. The rest of a line is cut into stretches, one more than it may have variable words. In a leaf,
   the lines that agree on a whole stretch form a cluster. Its template keeps each token that most
   of its distinct lines have in that place, and has a variable field elsewhere.
4. A line is an instance of the templates that it is similar to, and of its own wording.
5. A template recurs if it has enough holders for its length. Near copies count as one holder.

Only built-in functions run. The corpus is read four times and its text is shuffled once, to be
rewritten. Single tokens are shuffled only for the distinct lines of clusters. Texts of about the
same size that share a template are shuffled once more, to compare their word pairs.

Each step removes its working tables when it ends, and hands its result on through the caller's
``keep``. Only the numbers of the lines to drop are still on disk when the text is rewritten.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import unique_column_name
from tallyhouse.operators.joins import deduplicate_with_counts, shared, skew_join
from tallyhouse.storage.scratch import Materializer, materialize, working_tables

WILDCARD = "<*>"
TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*"
TOKEN_WITHOUT_DIGIT = r"(?<!\S)[^\s0-9]++(?!\S)"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """How lines are parsed, and how widespread a template must be to count as boilerplate.

    A line of ``passage_tokens`` or more recurs from ``passage_documents`` holders on, and one of
    ``sentence_tokens`` or more from ``sentence_documents``. Shorter lines often agree by chance,
    and need ``min_documents``. Copies count as one holder, so they do not erase one another. Two
    texts are near copies if each has ``copy_similarity`` of the other's size and word pairs.

    ``min_similarity`` is the share of the tokens after the leading ones that must agree with the
    template, wherever the others stand. A broadcast filter of at most ``2 ** sieve_bits`` rows
    saves work, and never changes the result.
    """

    min_documents: int = 10
    leading_tokens: int = 2
    min_similarity: float = 0.6
    sieve_bits: int = 20
    sentence_tokens: int = 5
    sentence_documents: int = 3
    passage_tokens: int = 20
    passage_documents: int = 2
    copy_similarity: float = 0.75

    def holders_needed(self) -> Column:
        """From how many holders on a line of so many ``tokens`` recurs."""
        return F.least(
            F.lit(self.min_documents),
            F.when(F.col("tokens") >= self.sentence_tokens, self.sentence_documents),
            F.when(F.col("tokens") >= self.passage_tokens, self.passage_documents),
        )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    count_column: str = "lines_dropped",
    copy_share: float | None = None,
) -> DataFrame:
    """Remove every instance of a recurring template from ``text``, and add how many there were.

    Lines end at line feeds; the others keep their order and exact wording. Blank lines stay, null
    and empty texts stay as they are, and a text that loses all its lines becomes empty. Every row
    is returned with its other columns, whatever its id; an earlier ``count_column`` is replaced.

    Texts that share most of their lines, yet are not all near copies, would each lose those lines.
    ``copy_share`` prevents that. A text counts as a copy if recurring lines make up at least that
    share of its bytes, and a template that mostly copies hold stays in the most typical of them.
    """
    key = unique_column_name(docs, "document")
    dropped = unique_column_name(docs, "dropped")
    with working_tables() as store:
        instances = _find_template_instances(docs, tree, store)
        recurring = _find_recurring_templates(docs, instances, tree, store).select(
            "template_id"
        )
        instances = skew_join(instances, recurring, "template_id", "left_semi")
        if copy_share is not None:
            instances = _exclude_canonical_instances(instances, copy_share, store)
        by_document = instances.groupBy(F.col("document").alias(key))
        numbers = by_document.agg(F.collect_set("line_no").alias(dropped))
        numbers = materialize(numbers, "dropped_lines")
    marked = skew_join(docs.withColumn(key, _document_hash()), numbers, key, "left")

    def without_dropped(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(dropped))
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    # The outer array binds the split lines to a name, so that they are not split again per line.
    rewritten = F.transform(F.array(F.split("text", "\n")), without_dropped)[0]
    columns = {
        "text": F.when(F.col(dropped).isNull(), F.col("text")).otherwise(rewritten),
        count_column: F.coalesce(F.array_size(dropped), F.lit(0)),
    }
    return marked.withColumns(columns).drop(key, dropped)


def recurring_templates(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Each ``template`` whose instances would be dropped, and how many ``documents`` hold one."""
    with working_tables() as store:
        lines, wordings = _find_candidate_lines(docs, tree, store)
        templates = store(_extract_templates(wordings, tree, store), "templates")
        instances = skew_join(lines, templates.drop("template"), "wording_id")
        texts = templates.select("template_id", "template").distinct()
        recurring = texts.join(
            _find_recurring_templates(docs, instances, tree, store), "template_id"
        )
        return materialize(recurring.drop("template_id"), "recurring_templates")


def _find_template_instances(
    docs: DataFrame, tree: TemplateTreeConfig, keep: Materializer
) -> DataFrame:
    """``document``, ``line_no`` and ``template_id`` for the lines that may be boilerplate."""
    with working_tables() as store:
        lines, wordings = _find_candidate_lines(docs, tree, store)
        templates = store(
            _extract_templates(wordings, tree, store).drop("template"), "templates"
        )
        return keep(
            skew_join(lines, templates, "wording_id").drop("wording_id"), "instances"
        )


def _find_recurring_templates(
    docs: DataFrame, instances: DataFrame, tree: TemplateTreeConfig, keep: Materializer
) -> DataFrame:
    """Each ``template_id`` that enough ``documents`` hold.

    A holder is not counted if it is a near copy of an earlier holder of the same template.
    """

    def widespread(holders: DataFrame) -> DataFrame:
        counts = holders.groupBy("template_id", "tokens").agg(
            F.expr("count(*) AS documents"),
            F.expr("min(struct(document, text_bytes)) AS earliest"),
        )
        return counts.filter(F.col("documents") >= tree.holders_needed()).drop("tokens")

    holders = shared(
        instances.select("template_id", "tokens", "document", "text_bytes").distinct()
    )
    with working_tables() as store:
        holders = store(
            skew_join(holders, widespread(holders), "template_id"), "holders"
        )
        copies = skew_join(
            holders,
            _find_near_duplicate_documents(docs, holders, tree, store),
            "document",
        )
        originals = holders.selectExpr("template_id", "document AS original")
        repeats = copies.join(originals, ["template_id", "original"], "left_semi")
        unrelated = holders.join(repeats, ["template_id", "document"], "left_anti")
        return keep(widespread(unrelated).drop("earliest"), "recurring")


def _find_near_duplicate_documents(
    docs: DataFrame, holders: DataFrame, tree: TemplateTreeConfig, keep: Materializer
) -> DataFrame:
    """Each ``document`` with the earlier holders, as ``original``, that it is a near copy of.

    The holders of a rare template are all compared with one another. Those of a widespread one are
    each compared with the earliest, so that the work grows only in step with their number.
    """
    rare = F.col("documents") <= tree.min_documents
    others = holders.filter(rare).selectExpr(
        "template_id", "struct(document, text_bytes) AS other"
    )
    with_each = skew_join(holders.filter(rare), others, "template_id")
    with_earliest = holders.filter(~rare).withColumn("other", F.col("earliest"))
    sizes = "text_bytes, other.text_bytes"
    pairs = (
        with_each.unionByName(with_earliest)
        .filter("other.document < document")
        .filter(f"least({sizes}) >= {tree.copy_similarity} * greatest({sizes})")
        .selectExpr("document", "other.document AS original")
    )
    texts = docs.select(_document_hash().alias("document"), "text")
    hashes = "transform(words, (word, at) -> hash(word, get(words, at + 1)))"
    enough = f"{tree.copy_similarity} * greatest(size(own), size(theirs))"
    with working_tables() as store:
        pairs = store(pairs.distinct(), "holder_pairs")
        wanted = pairs.selectExpr("explode(array(document, original)) AS document")
        hashed = (
            _apply_bloom_filter(texts, wanted, F.xxhash64("document"), tree, store)
            .distinct()
            .select(
                "document", F.explode(F.array(F.split("text", r"\s+"))).alias("words")
            )
            .selectExpr("document", f"array_distinct({hashes}) AS own")
        )
        own = store(hashed, "word_pairs")
        theirs = own.toDF("original", "theirs")
        both = skew_join(skew_join(pairs, own, "document"), theirs, "original")
        alike = both.filter(f"size(array_intersect(own, theirs)) >= {enough}")
        return keep(alike.select("document", "original"), "near_copies")


def _exclude_canonical_instances(
    instances: DataFrame, copy_share: float, keep: Materializer
) -> DataFrame:
    """The instances of recurring templates, but for those in the text that keeps a copied one.

    All templates rank their texts in the same order, so one text of a group keeps all its lines.
    """
    instances = keep(instances.distinct(), "recurring_lines")
    lines = instances.drop("template_id").distinct()
    shares = lines.groupBy("document").agg(
        F.expr("sum(line_bytes) / max(text_bytes) AS share")
    )
    holders = skew_join(
        instances.select("template_id", "document").distinct(), shares, "document"
    )
    keepers = holders.groupBy("template_id").agg(
        F.expr("max(struct(share, document)).document AS document"),
        F.expr(f"2 * count_if(share >= {copy_share}) > count(*) AS copied"),
    )
    return instances.join(
        keepers.filter("copied"), ["template_id", "document"], "left_anti"
    )


def _document_hash() -> Column:
    return F.unhex(F.md5("text"))


def _find_candidate_lines(
    docs: DataFrame, tree: TemplateTreeConfig, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """All lines that are in a leaf with enough lines to recur, and a few others.

    The first table has their places, the second each distinct ``wording`` and its ``lines``.
    """
    lines = (
        docs.select(
            _document_hash().alias("document"),
            F.octet_length("text").alias("bytes"),
            "text",
        )
        .select(
            "document",
            "bytes",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter(F.col("line").rlike(r"\S"))
        .select(
            "document",
            "line_no",
            _normalize_line(F.col("line")).alias("wording"),
            F.expr("octet_length(line) + 1 AS line_bytes"),
            F.expr("bytes + 1 AS text_bytes"),
        )
    )
    parsed = _with_leaf(lines, tree)
    leaves = parsed.groupBy("leaf", "tokens").agg(
        F.expr("count(*) AS lines"),
        F.expr("min(xxhash64(document)) < max(xxhash64(document)) AS mixed"),
    )
    large = leaves.filter(F.expr("if(mixed, lines, 1)") >= tree.holders_needed())
    wording_id = F.unhex(F.md5("wording")).alias("wording_id")
    with working_tables() as store:
        suspects = _apply_bloom_filter(parsed, large, F.col("leaf"), tree, store)
        suspects = store(
            suspects.select(*lines.columns, "tokens", wording_id), "suspect_lines"
        )
        wordings = keep(
            deduplicate_with_counts(suspects, "wording_id", "wording", name="lines"),
            "wordings",
        )
        return keep(suspects.drop("wording"), "line_places"), wordings


def _apply_bloom_filter(
    rows: DataFrame,
    wanted: DataFrame,
    code: Column,
    tree: TemplateTreeConfig,
    keep: Materializer,
) -> DataFrame:
    """All rows with the hash ``code`` of a wanted row, and a few others, without a shuffle.

    This is a Bloom filter: the code's high bits pick a word, and its low ones a bit in it.
    """
    slot = F.shiftrightunsigned(code, 64 - tree.sieve_bits)
    bit = F.pmod(code, 64).cast("int")
    places = wanted.select(slot.alias("slot"), bit.alias("bit"))
    sieve = places.groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, bit)) AS bits"))
    near = rows.withColumn("slot", slot).join(F.broadcast(keep(sieve, "sieve")), "slot")
    return near.filter(F.bit_get("bits", bit) == 1).select(*rows.columns)


def _normalize_line(line: Column) -> Column:
    """A line's tokens with one space between them, and a field for each that has a digit."""
    spaced = F.regexp_replace(line, r"\s+", " ")
    with_fields = F.regexp_replace(spaced, TOKEN_WITH_DIGIT, WILDCARD)
    # A row of bare figures is data, and is compared as it stands.
    masked = F.when(line.rlike(TOKEN_WITHOUT_DIGIT), with_fields).otherwise(spaced)
    return F.trim(
        F.when(line.rlike(r"[0-9\t-\r]") | line.contains("  "), masked).otherwise(line)
    )


def _with_leaf(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Add the number of ``tokens`` in each ``wording``, and the ``leaf`` that it leads to."""
    spaces = "octet_length(wording) - octet_length(replace(wording, ' '))"
    leaf = f"xxhash64(tokens, substring_index(wording, ' ', {tree.leading_tokens}))"
    return lines.withColumn("tokens", F.expr(spaces) + 1).withColumn(
        "leaf", F.expr(leaf)
    )


def _cluster_by_segment(wordings: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Each ``wording_id`` with the ``cluster`` of every one of its stretches.

    A line has more stretches than it may have variable words, so one is always free of them.
    """
    lead = tree.leading_tokens
    rest = f"bigint(greatest(tokens - {lead}, 0))"
    start, end = (f"int({rest} * {part} div parts)" for part in ("part", "(part + 1)"))
    cluster = (
        f"xxhash64(leaf, part, slice(words, {lead + 1} + {start}, {end} - {start}))"
    )
    return (
        _with_leaf(wordings, tree)
        .withColumn(
            "parts", F.expr(f"int(floor((1 - {tree.min_similarity}) * {rest})) + 1")
        )
        .withColumn("words", F.explode(F.array(F.split("wording", " "))))
        .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
        .selectExpr("wording_id", "lines", "tokens", f"{cluster} AS cluster")
    )


def _cluster_members(
    wordings: DataFrame, tree: TemplateTreeConfig, keep: Materializer
) -> DataFrame:
    """``wording_id``, ``cluster`` and its ``size``, for clusters of varied lines that may recur.

    Clusters with the same members have the same template, so one of them stands for all.
    """
    stretches = _cluster_by_segment(wordings, tree)
    clusters = stretches.groupBy("cluster", "tokens").agg(
        F.expr("count(*) AS size"),
        F.expr("sum(lines) AS lines"),
        F.expr("bit_xor(xxhash64(wording_id)) AS members"),
    )
    varied = clusters.filter("size > 1").filter(F.col("lines") >= tree.holders_needed())
    distinct = varied.groupBy("members", "size").agg(F.expr("min(cluster) AS cluster"))
    with working_tables() as store:
        chosen = store(distinct.drop("members"), "clusters")
        likely = _apply_bloom_filter(
            stretches, chosen, F.xxhash64("cluster"), tree, store
        )
        members = skew_join(likely, chosen, "cluster")
        return keep(members.select("wording_id", "cluster", "size"), "cluster_members")


def _extract_templates(
    wordings: DataFrame, tree: TemplateTreeConfig, keep: Materializer
) -> DataFrame:
    """Each distinct ``wording_id`` with every ``template`` that it is an instance of.

    The many clusters of a long line mostly yield one template. So each line's largest cluster goes
    first, and then all others follow whose members have no template in common yet.
    """
    members = _cluster_members(wordings, tree, keep)
    choices = members.groupBy("wording_id").agg(
        F.expr("max(struct(size, cluster)) AS choice")
    )
    largest = choices.select("choice.cluster").distinct()
    first = _match_cluster_templates(
        skew_join(members, largest, "cluster", "left_semi"), wordings, tree, keep
    )

    best = first.groupBy("wording_id").agg(
        F.expr("max(struct(size, md5(template) id)).id AS best")
    )
    others = skew_join(members, largest, "cluster", "left_anti")
    by_cluster = skew_join(others, best, "wording_id", "left").groupBy("cluster")
    states = by_cluster.agg(
        F.expr("count(best) = count(*) AND min(best) = max(best) AS settled")
    )
    unsettled = skew_join(members, states.filter("NOT settled"), "cluster", "left_semi")

    generalised = (
        first.union(_match_cluster_templates(unsettled, wordings, tree, keep))
        .drop("size")
        .distinct()
    )
    templates = generalised.union(wordings.select("wording_id", "wording"))
    return templates.withColumn("template_id", F.unhex(F.md5("template")))


def _match_cluster_templates(
    members: DataFrame,
    wordings: DataFrame,
    tree: TemplateTreeConfig,
    keep: Materializer,
) -> DataFrame:
    """The members of whole clusters that are similar to their cluster's ``template``."""
    lead = tree.leading_tokens
    agreeing = "size(filter(zip_with(split(wording, ' '), fields, (a, b) -> a = b), same -> same))"
    with working_tables() as store:
        members = store(members, "members")
        likely = _apply_bloom_filter(
            wordings.drop("lines"), members, F.xxhash64("wording_id"), tree, store
        )
        members = store(skew_join(likely, members, "wording_id"), "worded_members")
        similar = (
            skew_join(members, _majority_tokens(members), "cluster")
            .filter(
                f"{agreeing} - {lead} >= {tree.min_similarity} * (size(fields) - {lead})"
            )
            .select(
                "wording_id",
                "size",
                F.array_join("fields", " ", WILDCARD).alias("template"),
            )
        )
        return keep(similar, "generalised")


def _majority_tokens(members: DataFrame) -> DataFrame:
    """Per cluster and position, the token that most members have, or null if there is none."""
    tokens = members.selectExpr(
        "cluster", "size", "posexplode(split(wording, ' ')) AS (at, token)"
    )
    votes = deduplicate_with_counts(
        tokens, "cluster", "size", "at", "token", name="votes"
    )
    winner = F.expr("max(if(2 * votes > size, token, NULL)) AS token")
    fields = F.expr("sort_array(collect_list(struct(at, token))).token AS fields")
    return votes.groupBy("cluster", "at").agg(winner).groupBy("cluster").agg(fields)
