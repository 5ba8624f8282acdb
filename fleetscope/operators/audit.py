"""Audit-log processing: line pruning, record assembly, row rules and run accounting.

Input is one row per physical line of an extracted audit file. A file is
``(server_name, instance_name, audit_runtime, file_name)``; its category is the
catalog row whose ``delfilenaam`` equals the file name. A run is
``(server_name, instance_name, audit_runtime)``.

Records are comma-separated; a field starting with a double quote ends at the next
lone quote and may span lines (``""`` inside is a quote), other quotes are plain
characters, and a line's final CR is dropped. Whether a line starts inside a quoted
field depends on every earlier line of its file. Rather than sending a whole file to
one task, each line's effect on the quote state is classified with a regular
expression (JVM side), and the states are composed with a two-level prefix scan:
windows within fixed-size blocks of line numbers, then, for files of several blocks, a
small window over the blocks of each file. Numbering lines or records within a file uses the same
block-offset technique.

Rule tables are small, fixed catalogs; they are read once and compiled into column
expressions, so all rules of all categories are evaluated in one scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE_KEY = ["server_name", "instance_name", "audit_runtime", "file_name"]
RUN_KEY = ["server_name", "instance_name", "audit_runtime"]
#: A block of line numbers of a file; the unit that lines are dealt over tasks by.
BLOCK_KEY = [*FILE_KEY, "blk"]

#: Fields of an audit record, in file order. The record's own category field is
#: named ``category_field`` to keep it apart from the catalog category.
RECORD_FIELDS = ["event_time", "category_field", "event", "correlator", "status", "database", "userid",
                 "authid", "node", "appl_id", "appl_name", "pkg_schema", "pkg_name", "stmt_text",
                 "workstation"]
#: Fields typed as integers in landed records; all others stay text.
INTEGER_FIELDS = {"correlator": "bigint", "status": "int", "node": "int"}
#: Categories whose records carry a running number in their landing key.
NUMBERED_CATEGORIES = ("EXECUTE", "CONTEXT")
#: Lines per block of the prefix scans; bounds the rows any one window task sorts.
BLOCK_LINES = 1 << 16
#: Upper bound on the rule catalog, which is compiled into expressions on the driver.
MAX_RULES = 10_000

# Quote-state grammar (Java regular expressions). Possessive quantifiers keep the
# matcher linear and its stack flat on lines of tens of thousands of characters.
_QUOTED = '"(?:[^"]++|"")*+"'
_OPEN_TAIL = '"(?:[^"]++|"")*+\\z'
_FIELD = f'(?:{_QUOTED}[^,]*+|[^",][^,]*+|(?=,|\\z))'
#: From a record start, the line ends inside an open quoted field.
OUT_ENDS_IN = f'^(?:{_FIELD},)*+{_OPEN_TAIL}'
#: From inside a quoted field, the line ends inside an open quoted field.
IN_STAYS_IN = (f'^(?:(?:[^"]++|"")*+\\z|(?:[^"]++|"")*+"[^,]*+(?:,{_FIELD})*+,{_OPEN_TAIL})')
#: One field of an assembled record, with the separator that ends it. A quoted field without further quotes, as most are,
#: is found without its own; group 1 follows a quote in no other field.
FIELD_TOKEN = ('(?:^|(?<=,))(?:"(?=[^"]*+"(?:,|\\z)))?+'
               f'((?<=")[^"]*+(?=")|{_QUOTED}[^,]*+|[^",][^,]*+|{_OPEN_TAIL}|(?=,|\\z))"?+(?:,|\\z)')


@dataclass
class RuleBook:
    """The category catalog and rule tables, compiled on the driver."""

    categories: list[dict]
    line_rules: list[dict] = field(default_factory=list)
    row_rules: list[dict] = field(default_factory=list)

    def category_of(self, attr: str, file_col: str = "file_name") -> Column:
        """A column giving the category attribute ``attr`` of each file (null if none)."""
        expr = None
        for c in self.categories:
            cond = F.col(file_col) == F.lit(c["delfilenaam"])
            expr = F.when(cond, F.lit(c[attr])) if expr is None else expr.when(cond, F.lit(c[attr]))
        return expr if expr is not None else F.lit(None)

    def line_rule_match(self, rule: dict, line_col: str = "line", file_col: str = "file_name") -> Column:
        files = [c["delfilenaam"] for c in self.categories if c["rubriekid"] == rule["rubriekid"]]
        # Most rules look for a plain text, which is found faster without a regular expression.
        plain = not set(rule["rule_text"]) & set("\\^$.|?*+()[]{}")
        match = F.col(line_col).contains(F.lit(rule["rule_text"])) if plain else F.col(line_col).rlike(rule["rule_text"])
        return F.col(file_col).isin(files) & match

    def any_line_rule(self, line_col: str = "line", file_col: str = "file_name") -> Column:
        expr = F.lit(False)
        for r in self.line_rules:
            expr = expr | F.coalesce(self.line_rule_match(r, line_col, file_col), F.lit(False))
        return expr

    def first_row_rule(self) -> Column:
        """Index of the first active row rule a record satisfies, in rule order; null if none."""
        expr = None
        for i, r in enumerate(self.row_rules):
            if r["rule_text"] is None:
                continue
            cond = (F.col("rubriekid") == r["rubriekid"]) & F.coalesce(F.expr(r["rule_text"]), F.lit(False))
            expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
        return expr if expr is not None else F.lit(None).cast("int")


def load_rule_book(categories: DataFrame, rules: DataFrame) -> RuleBook:
    """Read the category and rule catalogs (small, fixed tables) and compile them."""
    cats = [r.asDict() for r in categories.limit(MAX_RULES + 1).collect()]
    rows = [r.asDict() for r in rules.limit(MAX_RULES + 1).collect()]
    if len(cats) > MAX_RULES or len(rows) > MAX_RULES:
        raise ValueError("rule catalogs exceed the size compiled into expressions")
    line_rules = [r for r in rows if r["rule_kind"] == "line" and r["rule_text"] is not None]
    row_rules = sorted((r for r in rows if r["rule_kind"] == "row" and r["actief"] == 1),
                       key=lambda r: (r["rubriekid"], r["filtersubid"]))
    return RuleBook(cats, line_rules, row_rules)


def with_blocks(lines: DataFrame) -> DataFrame:
    """Add ``blk``, the block that each line's number falls into; null in files that have the first block only.

    Files of several blocks can thus be told, and the others left out, before any text is shuffled.
    """
    # At most one file per BLOCK_LINES lines has several blocks, so these are few.
    long_files = lines.where(_block("line_no", None) != 0).select(*FILE_KEY, F.lit(True).alias("_long")).distinct()
    return lines.join(F.broadcast(long_files), FILE_KEY, "left").withColumn("blk", F.when(F.col("_long"), _block("line_no", None))).drop("_long")


def unique_lines(lines: DataFrame) -> DataFrame:
    """Lines of each file once, even when the file was delivered twice, with their block ``blk`` as by ``with_blocks``.

    Lines come sorted within their blocks, as ``assemble_records`` needs them, so their texts are shuffled once for both.
    """
    order = Window.partitionBy(*BLOCK_KEY).orderBy("line_no")
    numbered = with_blocks(lines).withColumns({"_row": F.row_number().over(order), "_rank": F.rank().over(order)})
    return numbered.where("_row = _rank").drop("_row", "_rank")


def with_category(df: DataFrame, book: RuleBook) -> DataFrame:
    """Attach the category id and name; files of no known category are dropped."""
    return (df.withColumn("rubriekid", book.category_of("rubriekid"))
              .withColumn("rubrieknaam", book.category_of("rubrieknaam"))
              .filter(F.col("rubriekid").isNotNull()))


def prune_lines(lines: DataFrame, book: RuleBook) -> DataFrame:
    """Drop lines matched by any line rule of their file's category."""
    return lines.filter(~book.any_line_rule())


def line_prune_counts(lines: DataFrame, book: RuleBook) -> DataFrame:
    """Per file and line rule of its category: lines the rule matches on its own, and all lines.

    Each rule is counted independently on the unpruned file, so a line matching two
    rules counts under both. One scan computes every rule's count.
    """
    aggs = [F.count(F.lit(1)).alias("total_lines")]
    for i, r in enumerate(book.line_rules):
        aggs.append(F.count_if(book.line_rule_match(r)).alias(f"r{i}"))
    per_file = lines.groupBy(*FILE_KEY).agg(*aggs)
    parts = []
    for i, r in enumerate(book.line_rules):
        files = [c["delfilenaam"] for c in book.categories if c["rubriekid"] == r["rubriekid"]]
        parts.append(F.when(F.col("file_name").isin(files),
                            F.struct(F.lit(r["description"]).alias("rule"),
                                     F.col(f"r{i}").cast("bigint").alias("hits"))))
    if not parts:
        return per_file.select(*FILE_KEY, F.lit(None).cast("string").alias("rule"),
                               F.lit(None).cast("bigint").alias("hits"), "total_lines").limit(0)
    exploded = per_file.select(*FILE_KEY, "total_lines", F.explode(F.array(*parts)).alias("p"))
    return exploded.filter(F.col("p").isNotNull()).select(
        *FILE_KEY, "p.rule", "p.hits", F.col("total_lines").cast("bigint").alias("total_lines"))


def _block(order: str, block: int | None) -> Column:
    size = block or BLOCK_LINES
    return F.floor(F.col(order) / F.lit(size)).cast("bigint").alias("blk")


def number_within(df: DataFrame, part, order: str, out: str, block: int | None = None) -> DataFrame:
    """Number rows 1.. within each ``part`` in ``order`` without sorting a whole part in one task.

    Rows are numbered within blocks of ``order`` values; each block is offset by the
    row count of the earlier blocks of its part (a small per-block table).
    """
    part = list(part)
    with_blk = df.withColumn("blk", _block(order, block))
    local = with_blk.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*part, "blk").orderBy(order)))
    counts = with_blk.groupBy(*part, "blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part).orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (local.join(offsets, [*part, "blk"])
                 .withColumn(out, (F.col("_off") + F.col("_local")).cast("bigint"))
                 .drop("blk", "_local", "_off"))


def _apply(last_const: Column, negs: Column, state: Column) -> Column:
    """Apply a composed transition (last constant, negation count) to ``state``."""
    flip_after = (negs - last_const.getField("n")) % 2 == 1
    via_const = last_const.getField("v") != flip_after
    return F.when(last_const.isNotNull(), via_const).otherwise(state != (negs % 2 == 1))


def _states_before(df: DataFrame, part: list[str], order: str, outside: str, inside: str) -> DataFrame:
    """Add ``_s0`` and ``_s1``: the quote state before each row where ``part`` starts outside or inside a quoted field.

    ``outside`` and ``inside`` name columns with the state behind a row that starts there.
    """
    prior = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    incl = prior.rowsBetween(Window.unboundedPreceding, 0)
    const, neg = F.col(outside) == F.col(inside), (F.col(outside) & ~F.col(inside)).cast("int")
    df = df.withColumn("_negs", F.sum(neg).over(incl))
    df = df.withColumn("_last", F.last(F.when(const, F.struct(F.col(outside).alias("v"), F.col("_negs").alias("n"))), ignorenulls=True).over(prior))
    before = F.col("_negs") - neg
    return df.withColumns({"_s0": _apply(F.col("_last"), before, F.lit(False)), "_s1": _apply(F.col("_last"), before, F.lit(True))}).drop("_negs", "_last")


def ends_inside(text: str, pattern: str) -> Column:
    """Whether a line ends inside a quoted field, by ``OUT_ENDS_IN`` or ``IN_STAYS_IN``."""
    # A last quote that neither opens a field nor belongs to a pair closes its field or is a plain character; so end most lines.
    closed = F.endswith(text, F.lit('"')) & ~F.endswith(text, F.lit('""')) & ~F.endswith(text, F.lit(',"')) & (F.col(text) != '"')
    return F.when(closed, False).otherwise(F.col(text).rlike(pattern))


def _starts_in_blocks(lines: DataFrame) -> DataFrame:
    """Add the quote states before each line and, for both, the latest record start of its block up to the line."""
    df = lines.withColumns({"_f0": ends_inside("text", OUT_ENDS_IN), "_f1": ends_inside("text", IN_STAYS_IN)})
    df = _states_before(df, BLOCK_KEY, "line_no", "_f0", "_f1")
    incl = Window.partitionBy(*BLOCK_KEY).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({f"_start{k}": F.max(F.when(~F.col(f"_s{k}"), F.col("line_no"))).over(incl) for k in (0, 1)})


def record_starts(lines: DataFrame) -> DataFrame:
    """Add ``record_start``: the line number where each line's record begins.

    ``lines`` have ``text`` and their block ``blk`` (see ``with_blocks``). A record begins at every line that does not start inside a
    quoted field. Both possible states at the start of a block are followed at once, so each line is classified in
    one pass; only files of several blocks need a second one, which tells how their blocks start.
    """
    long_lines = lines.select(*BLOCK_KEY, "line_no", "text").where("blk IS NOT NULL")
    after = {k: F.when(F.col(f"_s{k}"), F.col("_f1")).otherwise(F.col("_f0")) for k in (0, 1)}
    blocks = _starts_in_blocks(long_lines).groupBy(*BLOCK_KEY).agg(
        *[F.max_by(after[k], "line_no").alias(f"_after{k}") for k in (0, 1)], *[F.max(f"_start{k}").alias(f"_start{k}") for k in (0, 1)])
    # A file starts outside a quoted field.
    blocks = _states_before(blocks, FILE_KEY, "blk", "_after0", "_after1").withColumn("_inside", F.col("_s0"))
    earlier = Window.partitionBy(*FILE_KEY).orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*BLOCK_KEY, "_inside", F.max(F.when(F.col("_inside"), F.col("_start1")).otherwise(F.col("_start0"))).over(earlier).alias("_carry"))
    start = F.when(F.col("_inside"), F.col("_start1")).otherwise(F.col("_start0"))
    return (_starts_in_blocks(lines).join(F.broadcast(blocks), BLOCK_KEY, "left").withColumn("record_start", F.coalesce(start, "_carry"))
            .drop("_f0", "_f1", "_s0", "_s1", "_start0", "_start1", "_inside", "_carry"))


def strip_cr(line_col: str = "line") -> Column:
    """The line without its final carriage return."""
    line = F.col(line_col)
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def assemble_records(lines: DataFrame, keep=("instance_version",)) -> DataFrame:
    """Group a file's lines into records and split each record into fields.

    Input: lines of one or more files (already pruned if rules apply). Output: one
    row per record with ``record_start``, ``n_lines``, the record ``text`` (its lines
    joined by line breaks), ``fields`` (unquoted values) and ``field_count``.
    """
    extra = [c for c in keep if c in lines.columns]
    known = lines.dropna(subset=[*FILE_KEY, "line_no"])
    if "blk" not in lines.columns:
        known = with_blocks(known)
    staged = record_starts(known.select(*BLOCK_KEY, *extra, "line_no", strip_cr("line").alias("text")))
    parts = [*[F.first(c).alias(c) for c in extra], F.count(F.lit(1)).alias("n_lines"),
             F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("_parts")]
    # A short file's lines are together already, so its records need no shuffle; those of long files may span blocks.
    short = staged.where("blk IS NULL").groupBy(*BLOCK_KEY, "record_start").agg(*parts).drop("blk")
    grouped = short.union(staged.where("blk IS NOT NULL").groupBy(*FILE_KEY, "record_start").agg(*parts))
    text = F.array_join(F.transform("_parts", lambda p: p.getField("text")), "\n")
    recs = grouped.select(*FILE_KEY, *extra, "record_start", "n_lines", text.alias("text"))
    return with_fields(recs)


def with_fields(records: DataFrame) -> DataFrame:
    """Add the unquoted ``fields`` of each record's ``text``, and their ``field_count``."""
    tokens = F.regexp_extract_all(F.col("text"), F.lit(FIELD_TOKEN), 1)
    # The pattern finds one more, empty field behind a comma that ends a text inside an open quote.
    cut_off = F.endswith("text", F.lit(",")) & F.col("text").rlike(OUT_ENDS_IN)
    fields = F.transform(F.when(cut_off, F.slice(tokens, F.lit(1), F.size(tokens) - 1)).otherwise(tokens), _unquote)
    fields = F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(fields)
    # Filters on fields would split the text once more for each field they name; they stay behind an explode.
    return records.select("*", F.explode(F.array(fields)).alias("fields")).withColumn("field_count", F.size("fields").cast("int"))


def _unquote(tok: Column) -> Column:
    """The value of a field that ``FIELD_TOKEN`` found; only fields with quotes inside or behind them still have their own."""
    closed = F.regexp_extract(tok, f'^"((?:[^"]++|"")*+)"', 1)
    trailing = F.regexp_extract(tok, f'^"(?:[^"]++|"")*+"([^,]*+)', 1)
    value = (F.when(tok.rlike(f'^{_QUOTED}'), F.concat(F.replace(closed, F.lit('""'), F.lit('"')), trailing))
             .otherwise(F.replace(F.substring(tok, 2, 1 << 30), F.lit('""'), F.lit('"'))))
    return F.when(tok.startswith('"'), value).otherwise(tok)


def parsed_records(records: DataFrame) -> DataFrame:
    """Typed record columns from ``fields``; ``quarantined`` marks empty or malformed records."""
    ok = (F.col("field_count") == len(RECORD_FIELDS)) & (F.col("text") != "")
    cols = []
    for i, name in enumerate(RECORD_FIELDS):
        value = F.when(ok, F.col("fields").getItem(i))
        if name in INTEGER_FIELDS:
            value = F.expr(f"try_cast(fields[{i}] AS {INTEGER_FIELDS[name]})")
            value = F.when(ok, value)
        cols.append(value.alias(name))
    return records.select("*", (~ok).alias("quarantined"), *cols)


def version_of(instance_version: str = "instance_version") -> Column:
    """The first two blank-separated words of the instance version, joined by ``_``."""
    words = F.split(F.trim(F.col(instance_version)), " +")
    return F.concat_ws("_", F.slice(words, 1, 2))


def apply_row_rules(records: DataFrame, book: RuleBook) -> DataFrame:
    """Add ``rule_index``: the first active row rule each landed record satisfies (null: kept)."""
    idx = book.first_row_rule()
    return records.withColumn("rule_index", idx.cast("int"))


def rule_ids(book: RuleBook) -> Column:
    """Map a ``rule_index`` to struct(rubriekid, filtersubid)."""
    expr = None
    for i, r in enumerate(book.row_rules):
        val = F.struct(F.lit(r["rubriekid"]).cast("int").alias("rubriekid"),
                       F.lit(r["filtersubid"]).cast("int").alias("filtersubid"))
        cond = F.col("rule_index") == i
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr if expr is not None else F.lit(None)


def landed_records(lines: DataFrame, book: RuleBook, prune: bool = True) -> DataFrame:
    """Parsed records of every categorised file, line rules applied, with a quarantine flag."""
    files = with_category(unique_lines(lines), book)
    kept = prune_lines(files, book) if prune else files
    return records_of(kept)


def records_of(kept_lines: DataFrame) -> DataFrame:
    """Parsed records of categorised lines that survived pruning."""
    recs = assemble_records(kept_lines, keep=("instance_version", "rubriekid", "rubrieknaam"))
    return parsed_records(recs)


def categorised_lines(lines: DataFrame, book: RuleBook) -> DataFrame:
    """Each file's lines once, with category, ``pruned`` (any line rule matches) and ``rule_hits``.

    One pass evaluates every line rule; parsing reads the lines not pruned and the
    ledger sums the flags, so neither scans or de-duplicates the raw lines again.
    """
    files = with_category(unique_lines(lines), book)
    hits = [F.coalesce(book.line_rule_match(r), F.lit(False)).cast("int") for r in book.line_rules]
    rule_hits = sum(hits[1:], hits[0]) if hits else F.lit(0)
    return files.drop("blk").withColumns({"pruned": book.any_line_rule(), "rule_hits": rule_hits})


def warehouse_records(parsed: DataFrame, book: RuleBook) -> DataFrame:
    """Records that pass quarantine and every active row rule, numbered where the category wants it.

    ``record_no`` is the 1-based order of a record among its file's output records
    for the numbered categories, else null.
    """
    landed = parsed.filter(~F.col("quarantined"))
    kept = apply_row_rules(landed, book).filter(F.col("rule_index").isNull())
    return numbered_records(kept.withColumns({"version": version_of(), "category": F.col("rubrieknaam")}))


def numbered_records(kept: DataFrame) -> DataFrame:
    """Warehouse rows of records that passed all rules; only numbered categories are sorted."""
    numbered = F.coalesce(F.col("category").isin(list(NUMBERED_CATEGORIES)), F.lit(False))
    columns = ["server_name", "instance_name", "version", "audit_runtime", "category", "record_no",
               "file_name", "record_start", *RECORD_FIELDS]
    others = kept.filter(~numbered).withColumn("record_no", F.lit(None).cast("bigint"))
    return number_within(kept.filter(numbered), FILE_KEY, "record_start", "record_no").select(*columns).union(others.select(*columns))


def file_ledger(lines: DataFrame, parsed: DataFrame, book: RuleBook) -> DataFrame:
    """Row accounting per file: lines read and pruned, rule hits, records by outcome.

    ``lines`` are raw lines, or the output of ``categorised_lines``; ``parsed`` may have its ``rule_index`` already.

    ``balanced`` checks parsed = quarantined + filtered + promoted.
    """
    files = lines if "pruned" in lines.columns else categorised_lines(lines, book)
    line_stats = files.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if("pruned").alias("lines_pruned"),
        F.sum("rule_hits").alias("rule_hits"))
    judged = parsed if "rule_index" in parsed.columns else apply_row_rules(parsed, book)
    rec_stats = judged.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("records_parsed"),
        F.count_if(F.col("quarantined")).alias("records_quarantined"),
        F.count_if(~F.col("quarantined") & F.col("rule_index").isNotNull()).alias("records_filtered"),
        F.count_if(~F.col("quarantined") & F.col("rule_index").isNull()).alias("records_promoted"))
    counts = ["records_parsed", "records_quarantined", "records_filtered", "records_promoted"]
    out = line_stats.join(rec_stats, FILE_KEY, "left").fillna(0, subset=counts)
    return out.select(
        *FILE_KEY, *[F.col(c).cast("bigint").alias(c) for c in
                     ["lines_read", "lines_pruned", "rule_hits", *counts]],
        (F.col("records_parsed") == F.col("records_quarantined") + F.col("records_filtered")
         + F.col("records_promoted")).alias("balanced"))


#: The stored staging query of a category: SQL expressions over a filtered landing
#: record that give the staging row. Every category and table version uses it unless
#: a mapping for ``(category, version)`` replaces it.
DEFAULT_STAGING_QUERY = (
    "server_name", "instance_name", "version", "audit_runtime", "file_name", "record_start",
    *RECORD_FIELDS,
)


def stage_records(filtered: DataFrame, book: RuleBook, mappings: dict | None = None) -> DataFrame:
    """Staging rows of filtered landing records, each category through its stored query.

    ``mappings`` maps ``(rubrieknaam, version)`` to a list of SQL expressions; records
    of that category and version are staged with it, all others with
    ``DEFAULT_STAGING_QUERY``. Every query keeps ``staging_table`` and ``category``.
    Categories without records produce no rows and no work beyond the scan.
    """
    mappings = mappings or {}
    rows = filtered.withColumn("version", version_of())
    rows = rows.withColumns({"staging_table": book.category_of("dso_tabnaam"),
                             "category": F.col("rubrieknaam")})
    parts = []
    claimed = None
    for (cat, ver), exprs in sorted(mappings.items()):
        cond = (F.col("rubrieknaam") == cat) & (F.col("version") == ver)
        parts.append(rows.filter(cond).selectExpr("staging_table", "category", *exprs))
        claimed = cond if claimed is None else claimed | cond
    rest = rows if claimed is None else rows.filter(~F.coalesce(claimed, F.lit(False)))
    out = rest.selectExpr("staging_table", "category", *DEFAULT_STAGING_QUERY)
    for p in parts:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
