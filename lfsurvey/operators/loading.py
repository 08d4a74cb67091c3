"""Typed person and dwelling tables, and the lines they cannot hold.

Raw lines carry every cell as text.  Loading coerces each column by its
declared type, as one projection of native expressions, and tags a line with
the first rule it breaks.  Lines with no broken rule form the typed table;
the others are set aside with their reason, so ``read = loaded + rejected``
holds per file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lfsurvey import schemas as S
from lfsurvey.functions import text as tx
from lfsurvey.operators.deliveries import LINE_KEYS, dedupe_lines, latest_rows
from lfsurvey.sinks import cut_lineage
from lfsurvey.sources.staged import cells_by_header

REJECT_REASON = "reject_reason"


# ---------------------------------------------------------------- staged coercion
#
# Coercion runs as narrow projections instead of one wide expression per
# column: trim once, validate the trimmed text, then cast it.  Each step references the
# previous step's columns, so no cell is trimmed or matched twice and every
# step stays small enough for generated code.  The reject reason comes from the raw
# cells, so a report that needs few columns coerces only those.

def _kind(c: str, doubles, bigints, ids, strings, trimmed: bool) -> str:
    if c in doubles:
        return "double"
    if c in bigints:
        return "bigint"
    if c in ids:
        return "id"
    if c == "ciudad":
        return "geo"
    if c in strings:
        return "trimmed" if trimmed else "text"
    return "int"


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_WS_SQL = _sql_str(tx.WHITESPACE_CHARS)
_TOKENS_SQL = ", ".join(_sql_str(t) for t in tx.NULL_TOKENS)
_INT_SQL = "'^-?[0-9]+$'"
_DECIMAL_SQL = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _q(name: str) -> str:
    return f"`{name}`"


def _bare_sql(cell: str) -> str:
    """SQL test of a cell that starts with a digit or '-' and ends with a digit, as nearly every cell does.

    There is nothing to trim then, and it is no token for a missing value.  Trimming costs far more than this test.
    """
    return f"({cell} >= '-' AND {cell} < ':' AND right({cell}, 1) BETWEEN '0' AND '9')"


def _trimmed_sql(cell: str) -> str:
    return f"CASE WHEN {_bare_sql(cell)} THEN {cell} ELSE btrim({cell}, {_WS_SQL}) END"


def _integer_sql(cell: str, type_: str) -> str:
    """Strict integer of a raw cell: digits with an optional '-' after trimming.

    The cast accepts just these texts among bare cells, so only the others are trimmed and matched.
    """
    trimmed = f"btrim({cell}, {_WS_SQL})"
    return (f"CASE WHEN {cell} IS NULL THEN NULL WHEN {_bare_sql(cell)} "
            f"THEN try_cast({cell} AS {type_}) WHEN {trimmed} RLIKE {_INT_SQL} THEN try_cast({trimmed} AS {type_}) END")


def _staged_coercion(lines: DataFrame, kinds: dict[str, str], keep: list[str], names: list[str]) -> DataFrame:
    """``names`` (the ``keep`` expressions) plus a typed ``v_<col>`` per column.

    The steps are SQL expression lists, so each step is one call into
    the JVM however many columns the table has.
    """
    cols = list(kinds)
    step1 = []
    for c in cols:
        k = kinds[c]
        if k in ("int", "bigint"):
            step1.append(f"{_integer_sql(_q(c), k.upper())} AS {_q('v_' + c)}")
        elif k == "double":
            step1.append(f"btrim(translate(replace({_q(c)}, ' ', ''), ',', '.'), {_WS_SQL}) AS {_q('t_' + c)}")
        else:
            step1.append(f"{_trimmed_sql(_q(c))} AS {_q('t_' + c)}")
        if k in ("text", "trimmed", "geo"):
            step1.append(f"{_q(c)} AS {_q('r_' + c)}")
    s1 = lines.selectExpr(*keep, *step1)
    step2 = []
    for c in cols:
        k, t = kinds[c], _q("t_" + c)
        if k in ("int", "bigint"):
            step2.append(_q("v_" + c))
        elif k == "id":
            step2 += [t, f"{t} RLIKE {_INT_SQL} AS {_q('ok_' + c)}"]
        elif k == "double":
            step2 += [t, f"{t} RLIKE {_DECIMAL_SQL} AS {_q('ok_' + c)}"]
        else:
            kept = _q("r_" + c) if k == "text" else t
            step2.append(f"CASE WHEN {_q('r_' + c)} IS NULL OR {t} IN ({_TOKENS_SQL}) THEN NULL "
                         f"ELSE {kept} END AS {_q('v_' + c)}")
    s2 = s1.selectExpr(*map(_q, names), *step2)
    step3 = []
    for c in cols:
        k, t, ok, v = kinds[c], _q("t_" + c), _q("ok_" + c), _q("v_" + c)
        if k == "id":
            digits = f"(length({t}) - CAST(startswith({t}, '-') AS INT))"
            step3.append(f"CASE WHEN {ok} AND {digits} <= 38 THEN try_cast({t} AS DECIMAL(38,0)) END AS {v}")
        elif k == "double":
            step3.append(f"CASE WHEN {ok} THEN try_cast({t} AS DOUBLE) END AS {_q('d_' + c)}")
        elif k == "geo":
            step3.append(f"CASE WHEN length({v}) < 6 THEN lpad({v}, 6, '0') ELSE {v} END AS {v}")
        else:
            step3.append(v)
    s3 = s2.selectExpr(*map(_q, names), *step3)
    step4 = []
    for c in cols:
        v, d = _q("v_" + c), _q("d_" + c)
        finite = f"CASE WHEN NOT isnan({d}) AND abs({d}) < double('inf') THEN {d} END AS {v}"
        step4.append(finite if kinds[c] == "double" else v)
    return s3.selectExpr(*map(_q, names), *step4)


def _overflow_sql(kinds: dict[str, str]) -> tuple[str, str]:
    """SQL tests of a raw line: an integer cell outside its type's range, and an identifier of over 38 digits.

    Hardly any line holds a number that long, so one pattern over all cells
    decides whether they are looked at one by one.
    """
    def found(of: tuple[str, ...], digits: int, test: str) -> str:
        cells = ", ".join(_q(c) for c in kinds if kinds[c] in of)
        whole = f"btrim(x, {_WS_SQL})"
        return (f"(concat_ws(' ', {cells}) RLIKE '[0-9]{{{digits}}}' AND "
                f"exists(array({cells}), x -> {whole} RLIKE {_INT_SQL} AND {test.format(whole)}))")
    ints = found(("int",), 10, "try_cast({} AS INT) IS NULL")
    bigints = found(("bigint",), 19, "try_cast({} AS BIGINT) IS NULL")
    return f"({ints} OR {bigints})", found(("id",), 39, "length(replace({}, '-', '')) > 38")


def _text_sql(c: str) -> str:
    return f"CASE WHEN {_bare_sql(_q(c))} THEN {_q(c)} WHEN {_q(c)} IS NULL OR btrim({_q(c)}, {_WS_SQL}) IN ({_TOKENS_SQL}) THEN NULL ELSE {_q(c)} END"


# ---------------------------------------------------------------- persons

PERSON_KINDS = {c: _kind(c, S.PERSON_DOUBLE, S.PERSON_BIGINT, S.PERSON_IDS, S.PERSON_STRING, False)
                for c in S.PERSON_COLUMNS}


def coerce_person_lines(lines: DataFrame, keep_raw: tuple[str, ...] = (), carry: tuple[str, ...] = ()) -> DataFrame:
    """Line keys, the reject reason and all 84 typed person columns.

    ``keep_raw`` names raw cells to carry along as ``raw_<name>``; ``carry``
    names other columns of ``lines`` passed through unchanged.
    """
    names = [*LINE_KEYS, REJECT_REASON, *[f"raw_{c}" for c in keep_raw], *carry]
    overflow, long_id = _overflow_sql(PERSON_KINDS)
    reason = (
        f"CASE WHEN ({_text_sql('ciudad')}) IS NULL THEN 'ciudad_missing' "
        f"WHEN NOT coalesce(({_text_sql('periodo')}) RLIKE '^[0-9]{{6}}$', false) THEN 'periodo_invalid' "
        f"WHEN ({_text_sql('area')}) IS NOT NULL AND NOT coalesce(area RLIKE '^[0-9]+$' "
        "AND try_cast(area AS INT) BETWEEN 0 AND 255, false) THEN 'area_invalid' "
        f"WHEN {overflow} THEN 'integer_overflow' WHEN {long_id} THEN 'id_overflow' END"
    )
    keep = [*map(_q, LINE_KEYS), f"{reason} AS {REJECT_REASON}", *[f"{_q(c)} AS {_q('raw_' + c)}" for c in keep_raw], *map(_q, carry)]
    return _staged_coercion(lines, PERSON_KINDS, keep, names).selectExpr(*map(_q, names), *_stored_types(S.PERSON_SCHEMA))


def _stored_types(schema) -> list[str]:
    return [f"CAST({_q('v_' + f.name)} AS {f.dataType.simpleString()}) AS {_q(f.name)}" for f in schema]


def person_load(rows: DataFrame, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Latest-delivery person lines, coerced and tagged (loaded and rejected together)."""
    return dedupe_lines(coerce_person_lines(latest_rows(rows), keep_raw))


def loadable(tagged: DataFrame) -> DataFrame:
    """Tagged lines without a reject reason, reason column dropped."""
    return tagged.filter(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def rejected(tagged: DataFrame) -> DataFrame:
    """Tagged lines with a reject reason."""
    return tagged.filter(F.col(REJECT_REASON).isNotNull())


def load_person_table(rows: DataFrame) -> DataFrame:
    """The typed person table: line keys plus the 84 survey columns of every loadable line."""
    return dedupe_lines(loadable(coerce_person_lines(latest_rows(rows))))


def person_rejects(rows: DataFrame) -> DataFrame:
    """Person lines the typed table cannot hold, with the first rule each breaks and its raw codes."""
    tagged = person_load(rows, keep_raw=("ciudad", "periodo", "area"))
    return rejected(tagged).select(
        "source_file", "line_no", F.col(REJECT_REASON).alias("reason"),
        "raw_ciudad", "raw_periodo", "raw_area",
    )


# ---------------------------------------------------------------- dwellings

DWELLING_KINDS = {c: _kind(c, S.DWELLING_DOUBLE, S.DWELLING_BIGINT, S.DWELLING_IDS, S.DWELLING_STRING, True)
                  for c in S.DWELLING_COLUMNS}


def coerce_dwelling_lines(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Line keys, the reject reason, the columns named by ``carry`` and all 105 typed dwelling columns."""
    names = [*LINE_KEYS, REJECT_REASON, *carry]
    overflow, long_id = _overflow_sql(DWELLING_KINDS)
    reason = (f"CASE WHEN ({_text_sql('periodo')}) IS NULL THEN 'periodo_missing' "
              f"WHEN {overflow} THEN 'integer_overflow' WHEN {long_id} THEN 'id_overflow' END")
    keep = [*map(_q, LINE_KEYS), f"{reason} AS {REJECT_REASON}", *map(_q, carry)]
    return _staged_coercion(lines, DWELLING_KINDS, keep, names).selectExpr(*map(_q, names), *_stored_types(S.DWELLING_SCHEMA))


def dwelling_load(rows: DataFrame) -> DataFrame:
    return dedupe_lines(coerce_dwelling_lines(latest_rows(rows)))


def load_dwelling_table(rows: DataFrame) -> DataFrame:
    """The typed dwelling table: line keys plus the 105 survey columns of every loadable line."""
    return dedupe_lines(loadable(coerce_dwelling_lines(latest_rows(rows))))


def dwelling_rejects(rows: DataFrame) -> DataFrame:
    tagged = dwelling_load(rows)
    return rejected(tagged).select(
        "source_file", "line_no", F.col(REJECT_REASON).alias("reason"))


def dwelling_overflows(rows: DataFrame) -> DataFrame:
    """Each integer cell that made a dwelling line be rejected: ``source_file``, ``line_no``, ``column_name`` and ``cell``."""
    cells = ", ".join(f"struct('{c}' AS column_name, {_q(c)} AS cell)" for c, k in DWELLING_KINDS.items() if k in ("int", "bigint"))
    whole = f"btrim(x.cell, {_WS_SQL})"
    beyond = (f"filter(array({cells}), x -> {whole} RLIKE {_INT_SQL} AND CASE WHEN x.column_name IN "
              f"({', '.join(map(_sql_str, S.DWELLING_BIGINT))}) THEN try_cast({whole} AS BIGINT) IS NULL ELSE try_cast({whole} AS INT) IS NULL END)")
    tagged = coerce_dwelling_lines(latest_rows(rows).withColumn("beyond", F.expr(beyond)), carry=("beyond",))
    lines = dedupe_lines(tagged.where(F.col(REJECT_REASON) == "integer_overflow").select(*LINE_KEYS, "beyond"))
    return lines.select("source_file", "line_no", F.explode("beyond").alias("x")).select("source_file", "line_no", "x.*")


# ---------------------------------------------------------------- lost values

WORD_BITS = 60


def lost_values(lines: DataFrame, kinds: dict[str, str], coerce: Callable[..., DataFrame]) -> DataFrame:
    """Number cells of loadable lines that held a value but load as NULL, per file and column.

    ``lines`` are latest-delivery lines, ``kinds`` and ``coerce`` those of their table.  Each line is
    reduced to the cells it lost and to one bit per column that loaded before anything is shuffled.  Lines
    of a file in which the same columns loaded are counted together before the bits become rows.
    """
    numbers = [c for c, k in kinds.items() if k in ("int", "bigint", "id", "double")]
    tagged = coerce(lines.withColumn("cells", F.array(*map(F.col, numbers))), carry=("cells",))
    words = range(0, len(numbers), WORD_BITS)
    loaded = [" | ".join(f"shiftleft(CAST({_q(c)} IS NOT NULL AS BIGINT), {i})" for i, c in enumerate(numbers[at:at + WORD_BITS])) for at in words]
    is_lost = [f"({_q(c)} IS NULL AND cells[{i}] IS NOT NULL AND btrim(cells[{i}], {_WS_SQL}) NOT IN ({_TOKENS_SQL}))" for i, c in enumerate(numbers)]
    each = ", ".join(f"CASE WHEN {x} THEN struct({i} AS i, cells[{i}] AS cell) END" for i, x in enumerate(is_lost))
    kept = loadable(tagged).selectExpr(*LINE_KEYS, f"array({', '.join(loaded)}) AS loaded", f"array_compact(array({each})) AS lost")
    kept = cut_lineage(dedupe_lines(kept))
    bits = F.array(*[F.getbit(F.col("loaded")[i // WORD_BITS], F.lit(i % WORD_BITS)) for i in range(len(numbers))])
    held = kept.groupBy("source_file", "loaded").agg(F.count("*").alias("n")).select("source_file", "n", F.posexplode(bits).alias("i", "bit")) \
        .groupBy("source_file", "i").agg(F.sum(F.col("n") * F.col("bit")).alias("n_loaded"))
    lost = kept.select("source_file", "line_no", F.explode("lost").alias("x")).groupBy("source_file", "x.i") \
        .agg(F.count("*").alias("n_lost"), F.min(F.struct("line_no", "x.cell")).alias("first"))
    names, filled = F.array(*map(F.lit, numbers)), F.col("n_loaded") + F.col("n_lost")
    return lost.join(held, ["source_file", "i"]).select(
        "source_file", F.get(names, "i").alias("column_name"), filled.alias("n_filled"), "n_lost", (100 * F.col("n_lost") / filled).alias("lost_pct"),
        F.col("first.line_no").alias("first_line"), F.col("first.cell").alias("first_value"))


def lost_person_values(rows: DataFrame) -> DataFrame:
    """Values of person files that are lost on loading (see :func:`lost_values`)."""
    return lost_values(latest_rows(rows), PERSON_KINDS, coerce_person_lines)


def lost_dwelling_values(rows: DataFrame) -> DataFrame:
    """Values of dwelling files that are lost on loading (see :func:`lost_values`)."""
    return lost_values(latest_rows(rows), DWELLING_KINDS, coerce_dwelling_lines)


# ---------------------------------------------------------------- sentinels

SENTINEL = -404


def load_person_table_with_sentinels(rows: DataFrame) -> DataFrame:
    """The typed person table with -404 for every missing value, for stores that can't hold NULL.

    Lines that lack nothing but their parish code are kept too, with '-404' as ``ciudad``.
    """
    missing = F.expr(_text_sql("ciudad")).isNull()
    lines = latest_rows(rows).withColumn("missing", missing).withColumn("ciudad", F.when(missing, "0").otherwise(F.col("ciudad")))
    typed = dedupe_lines(loadable(coerce_person_lines(lines, carry=("missing",))))
    typed = typed.withColumn("ciudad", F.when(F.col("missing"), F.lit(str(SENTINEL))).otherwise(F.col("ciudad")))
    return typed.select(*LINE_KEYS, *[F.coalesce(f.name, F.lit(SENTINEL).cast(f.dataType)).alias(f.name) for f in S.PERSON_SCHEMA])


def without_sentinels(table: DataFrame) -> DataFrame:
    """The typed person table again, for computing indicators: sentinels are NULL and lines without a parish code are gone."""
    return table.where(F.col("ciudad") != str(SENTINEL)).select(
        *LINE_KEYS, *[F.nullif(f.name, F.lit(SENTINEL).cast(f.dataType)).alias(f.name) for f in S.PERSON_SCHEMA])


# ---------------------------------------------------------------- staged files

STAGED = {"persona": (S.PERSON_COLUMNS, coerce_person_lines), "vivienda": (S.DWELLING_COLUMNS, coerce_dwelling_lines)}


def load_staged_lines(lines: DataFrame, dataset: str) -> DataFrame:
    """Lines of staged CSVs (see ``sources.staged``) coerced and tagged as the raw tables' lines are.

    A line with more cells than its header can't be placed and is rejected as ``too_many_cells``.
    """
    columns, coerce = STAGED[dataset]
    tagged = coerce(cells_by_header(lines, columns), carry=("too_long",))
    reason = F.when(F.col("too_long"), "too_many_cells").otherwise(F.col(REJECT_REASON))
    return tagged.withColumn(REJECT_REASON, reason).drop("too_long")


# ---------------------------------------------------------------- audits

def _audit(tagged: DataFrame, dataset: str) -> DataFrame:
    return tagged.groupBy("source_file", "file_modified").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(REJECT_REASON).isNull()).alias("rows_loaded"),
        F.count_if(F.col(REJECT_REASON).isNotNull()).alias("rows_rejected"),
    ).select(F.lit(dataset).alias("dataset"), "source_file", "file_modified",
             "rows_read", "rows_loaded", "rows_rejected")


def load_audit(person_raw: DataFrame, dwelling_raw: DataFrame) -> DataFrame:
    """Lines read, loaded and rejected per dataset and file, for each file's latest delivery."""
    persons = person_load(person_raw).select(*LINE_KEYS, REJECT_REASON)
    dwellings = dwelling_load(dwelling_raw).select(*LINE_KEYS, REJECT_REASON)
    return _audit(persons, "persona").unionByName(_audit(dwellings, "vivienda"))


def ledger_status(rows_loaded: Column, rows_rejected: Column) -> Column:
    """'loaded' when nothing was rejected, 'failed' when nothing loaded, else 'partial'."""
    return (F.when(rows_rejected == 0, "loaded")
            .when(rows_loaded == 0, "failed")
            .otherwise("partial"))


def strict_file_validation(person_raw: DataFrame) -> DataFrame:
    """Per person file, whether strict mode accepts it whole, with its first bad line and reason.

    A file fails as a whole if any of its latest-delivery lines is rejected.
    """
    tagged = person_load(person_raw).select("source_file", "line_no", REJECT_REASON)
    bad = F.col(REJECT_REASON).isNotNull()
    first = F.min(F.when(bad, F.struct(F.col("line_no"), F.col(REJECT_REASON))))
    return tagged.groupBy("source_file").agg(
        first.alias("first"), F.count_if(bad).alias("n_rejected"),
    ).select(
        "source_file",
        F.when(F.col("n_rejected") > 0, "failed").otherwise("ok").alias("status"),
        F.col("first.line_no").alias("first_bad_line"),
        F.col(f"first.{REJECT_REASON}").alias("first_reason"),
        "n_rejected",
    )
