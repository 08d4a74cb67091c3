"""Landing-tree jobs on a small tree built here, checked against plain-Python readings."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F
from lfsurvey.sources import landing as ls

ROOT = "/landing/encuesta"
T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


# Made-up survey files: a loose person file, a Latin-1 file with ',' and upper-case headers,
# an archive with a nested archive, a truncated archive, and a basename both loose and archived.
PERSON_SEMI = b"ciudad;p02;p03;condact;fexp;ingrl;secemp;p07\r\n10150;1;40;1;100,5;900;1;2\r\n\r\n90150;2;12;;50;;;1\r\n"
PERSON_LATIN = "CIUDAD,SEXO,EDAD,CONDACT3,PESO,INGRL,P42,P47A,P49,DOMINIO\n170150,2,30,2,80.5,400,10,1,1,Amazonía\n".encode("latin-1")
DWELLING = b"area;ciudad;periodo;vi01\n1;010150;202403;2\n"
INNER = _zip({"BDD/encuesta_persona_2024_03_x.csv": PERSON_SEMI, "notas.txt": b"x"})
OUTER = _zip({"interno.zip": INNER, "BDD/vivienda_2024_03.csv": DWELLING, "BDD/bdd_vivienda.csv": DWELLING})
FILES = [
    (f"{ROOT}/2024/Marzo/encuesta_persona_2024_03_x.csv", PERSON_SEMI, 0),
    (f"{ROOT}/2024/Marzo/BDD_2024_03.zip", OUTER, 1),
    (f"{ROOT}/2024/Marzo/roto.ZIP", OUTER[:40], 2),
    (f"{ROOT}/2019/Junio Trimestral/modal_1/PERSONAS_2019_06.CSV", PERSON_LATIN, 3),
    (f"{ROOT}/2019/suelto.csv", PERSON_SEMI, 4),
    (f"{ROOT}/2019/Junio Trimestral/metodologia.pdf", b"%PDF", 5),
]


@pytest.fixture(scope="module")
def landed(spark):
    rows = [(p, T0 + dt.timedelta(hours=h), len(c), bytearray(c)) for p, c, h in FILES]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_catalog(landed):
    got = {r["path"]: (r["year"], r["period"], r["kind"]) for r in ls.raw_file_catalog(landed).collect()}
    assert got == {
        f"{ROOT}/2024/Marzo/encuesta_persona_2024_03_x.csv": (2024, "Marzo", "csv"),
        f"{ROOT}/2024/Marzo/BDD_2024_03.zip": (2024, "Marzo", "zip"),
        f"{ROOT}/2024/Marzo/roto.ZIP": (2024, "Marzo", "zip"),
        f"{ROOT}/2019/Junio Trimestral/modal_1/PERSONAS_2019_06.CSV": (2019, "Junio Trimestral", "csv"),
    }


def _expand_by_hand(path, data):
    out = []

    def walk(blob, prefix, label):
        try:
            with zipfile.ZipFile(io.BytesIO(blob)) as z:
                members = [(i.filename, z.read(i)) for i in z.infolist() if not i.is_dir()]
        except Exception:
            out.append((path, label, None, True))
            return
        for name, content in members:
            if name.lower().endswith(".zip"):
                walk(content, prefix + name + "/", prefix + name)
            else:
                out.append((path, prefix + name, content, False))
    walk(data, "", None)
    return out


def test_archive_expand_matches_zipfile(landed):
    got = sorted((r["archive"], r["member"] or "", bytes(r["content"]) if r["content"] else None,
                  r["error"] is not None) for r in ls.archive_expand(landed).collect())
    exp = []
    for p, c, _ in FILES:
        if p.lower().endswith(".zip"):
            exp += [(a, m or "", b, e) for a, m, b, e in _expand_by_hand(p, c)]
    assert got == sorted(exp)


def _profile_by_hand(data: bytes):
    if data[:3] == b"\xef\xbb\xbf":
        data = data[3:]
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in data.decode("latin-1").split("\n")]
    lines = [ln for ln in lines if ln][:3]
    sep = None
    for ch in (";", ","):
        counts = {ln.count(ch) for ln in lines}
        if len(counts) == 1 and counts.pop() > 0:
            sep = ch
            break
    return sep, (lines[0].split(sep) if sep else [])


def test_layout_profile_matches_hand_reading(landed):
    got = {r["path"]: (r["sep"], list(r["header"])) for r in ls.csv_layout_profile(landed).collect()}
    exp = {p: _profile_by_hand(c) for p, c, _ in FILES if p.lower().endswith(".csv")}
    assert got == exp


def test_scan_round_trip(landed):
    cells = ls.explode_cells(landed.filter(F.col("path").endswith("x.csv")),
                             ls.decode_utf8(F.col("content")), F.lit(";"))
    got = {(r["row_no"], r["column"]): r["value"] for r in cells.collect()}
    assert got[(1, "fexp")] == "100,5" and got[(2, "condact")] is None and got[(2, "ciudad")] == "90150"
    assert len(got) == 2 * 8


def test_union_keeps_repeated_unnamed_and_extra_cells(spark):
    # made-up files whose headers repeat a name and leave some empty; late lines are longer and shorter than the header
    files = spark.createDataFrame([("a.csv", bytearray(b"Edad;sexo;EDAD;;\n" + b"0;0;0;0;0\n" * 12 + b"1;2;3;4;5;6\n7;8\n")),
                                   ("b.csv", bytearray(b"sexo,edad,area\n9,10,\n"))], "path string, content binary")
    rows = {(r.path, r.row_no): r.asDict() for r in ls.union_by_name(files).collect()}
    assert len(rows) == 15
    long = rows["a.csv", 13]
    assert [long[c] for c in ("edad", "sexo", "edad#2", "#4", "#5", "extra_cells")] == ["1", "2", "3", "4", "5", ["6"]]
    short = rows["a.csv", 14]
    assert (short["edad"], short["sexo"], short["edad#2"], short["extra_cells"]) == ("7", "8", None, None)
    assert (rows["b.csv", 1]["edad"], rows["b.csv", 1]["sexo"], rows["b.csv", 1]["area"]) == ("10", "9", None)
