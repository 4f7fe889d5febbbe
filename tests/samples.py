"""Handwritten test data. All patients, files and artifacts are synthetic, and many are deliberately malformed."""

import io
import json
import math
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape

FACT_TABLES = (
    "screenings",
    "intake_records",
    "form_posts",
    "uploads",
    "training_files",
    "past_scores",
    "lineitem",
)
STATIC_TABLES = (
    "clinics",
    "saved_models",
    "model_inputs",
    "model_trees",
    "int8_artifacts",
)

NOON = datetime(2025, 3, 31, 12, 0, 0, 123456)
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = "gender,age,hypertension,heart_disease,smoking_history,bmi,HbA1c_level,blood_glucose_level"
LOW_RISK_LINE = "Female,30,0,0,never,22.5,5.0,90"
HIGH_RISK_LINE = "Male,71,1,1,former,36.2,8.8,260"


def make_record(record_id: int, **overrides) -> dict:
    """Build a labelled screening record for a healthy patient, with optional field overrides."""
    return {
        "record_id": record_id,
        "patient_id": record_id,
        "clinic_id": 1,
        "screened_at": NOON,
        "received_at": NOON,
        "gender": "Female",
        "age": 30.0,
        "hypertension": 0,
        "heart_disease": 0,
        "smoking_history": "never",
        "bmi": 22.5,
        "hba1c_level": 5.0,
        "blood_glucose_level": 90,
        "diabetes": "0",
    } | overrides


def make_post(post_id: int, **overrides) -> dict:
    """Build a valid form post, with optional field overrides."""
    fields = dict(zip(HEADER.lower().split(","), LOW_RISK_LINE.split(","), strict=True))
    return (
        {"post_id": post_id, "clinic_id": 1, "posted_at": NOON, "received_at": NOON}
        | fields
        | overrides
    )


def make_upload(row_id: int, content: str | bytes | None, **overrides) -> dict:
    """Build a row for ``uploads`` or ``training_files``."""
    content = content.encode() if isinstance(content, str) else content
    ids = {"upload_id": row_id, "file_id": row_id, "clinic_id": 1}
    return (
        ids
        | {"received_at": NOON, "file_name": "list.csv", "file_bytes": content}
        | overrides
    )


def score(
    score_id: int,
    probability: float | None,
    label: int | None,
    scorer="made_up",
    split="validation",
) -> dict:
    """Build a row for ``past_scores``."""
    ids = {
        "score_id": score_id,
        "record_id": score_id,
        "scorer": scorer,
        "split_name": split,
    }
    return ids | {"scored_at": NOON, "true_label": label, "probability": probability}


def artifact(**overrides) -> str:
    """Build the artifact JSON for a model with eight inputs, with optional field overrides."""
    defaults = {
        "format": "logistic_int8_v1",
        "weight_scale": 0.01,
        "weights_int8": [1, -127, 127, 0, 5, 6, 7, 8],
    }
    return json.dumps(defaults | {"intercept": -1} | overrides)


def workbook(rows: list[list], decoy: list[list] = ()) -> bytes:
    """Build an XLSX workbook that uses shared strings and stores its first sheet as ``sheet2.xml``.

    None omits a cell, and bytes are written as raw cell XML. Styles 1 and 2 are date formats, and style 3 is a
    number format with a unit suffix.
    """
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    strings = sorted(
        {cell for row in (*rows, *decoy) for cell in row if isinstance(cell, str)}
    )

    def render_cell(address: str, value) -> str:
        if isinstance(value, bytes):
            return value.decode()
        type_attr, raw_value = (
            (' t="s"', strings.index(value)) if isinstance(value, str) else ("", value)
        )
        return (
            ""
            if value is None
            else f'<c r="{address}"{type_attr}><v>{raw_value}</v></c>'
        )

    def render_sheet(table: list[list]) -> str:
        lines = (
            "".join(render_cell(f"{chr(65 + x)}{y}", v) for x, v in enumerate(row))
            for y, row in enumerate(table, 1)
        )
        return f'<worksheet xmlns="{main_ns}"><sheetData><row>{"</row><row>".join(lines)}</row></sheetData></worksheet>'

    parts = {
        "_rels/.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_ns}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{main_ns}"><numFmts><numFmt numFmtId="164" formatCode="DD.MM"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts><cellXfs>'
        + "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165))
        + "</cellXfs></styleSheet>",
        "xl/workbook.xml": f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>'
        '<sheet name="A" sheetId="7" r:id="b"/><sheet name="B" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="d" Type="{rels_ns}/styles" Target="styles.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">'
        + "".join(
            f"<si><r><t>{escape(text[:2])}</t></r><r><t>{escape(text[2:])}</t></r></si>"
            for text in strings
        )
        + "</sst>",
        "xl/worksheets/sheet1.xml": render_sheet(decoy),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


_EDGE_CASE_RECORDS = [
    {"record_id": -(2**62), "received_at": NOON},
    {"record_id": 2**62 + 1, "received_at": NOON, "diabetes": "1"},
    make_record(2**62, patient_id=1, screened_at=None, clinic_id=None),
    make_record(
        1,
        age=math.nan,
        bmi=math.inf,
        hba1c_level=-math.inf,
        diabetes=f"{IDEOGRAPHIC_SPACE}Positive\t",
    ),
    make_record(
        2,
        gender=f"{NO_BREAK_SPACE}Male\n",
        smoking_history=IDEOGRAPHIC_SPACE,
        remark='a,"b"\r\nc\n\n\\ ',
    ),
    make_record(
        3, gender="it's ${x} \\ `q`", smoking_history="\N{NO SMOKING SYMBOL}", remark=""
    ),
    make_record(
        4,
        gender="\N{FULLWIDTH LATIN CAPITAL LETTER M}",
        smoking_history="no  info~",
        remark=" \r",
    ),
    make_record(
        5,
        hypertension=-1,
        heart_disease=9,
        blood_glucose_level=-5,
        bmi=80.05,
        age=120.000001,
        remark='"',
    ),
    make_record(
        6,
        hypertension=None,
        heart_disease=0,
        clinic_id=999_999,
        legacy_class="#",
        remark="null",
    ),
    make_record(
        7,
        hypertension=0,
        heart_disease=None,
        clinic_id=999_999,
        legacy_class="",
        remark="x" * 20_000,
    ),
    make_record(8, age=0.0, diabetes="1", remark='""'),
    make_record(9, age=-0.0, diabetes="Negative", remark="\\"),
    make_record(10, diabetes="1.0", remark='\\"'),
    make_record(11, diabetes=" ", remark="\x00"),
    make_record(12, diabetes="\N{NO SMOKING SYMBOL}"),
    make_record(13, diabetes="\N{FULLWIDTH DIGIT ONE}"),
    make_record(14, bmi=1e9, blood_glucose_level=2**31 - 1),
]

_NUMBER_TEXTS = (
    "+52",
    "61.",
    ".5",
    "1e1",
    "-0",
    "5,7",
    "12d",
    "inf",
    "1e999",
    "NA",
    ".",
    "1 2",
    "0x1",
    "٣",
    "",
    None,
)

EDGE_CASE_FILES = [
    None,
    "",
    "\n\r\n",
    BYTE_ORDER_MARK,
    HEADER,
    f"{BYTE_ORDER_MARK}\r\n{HEADER}\r\n\r\n{LOW_RISK_LINE}\r\n\n{HIGH_RISK_LINE}",
    f'{HEADER},"a,""b""\nc"\n{HIGH_RISK_LINE},"x\r\n\n,""y"""\n"Male","40","","0",""," NA ",6,"1e2"\n',
    f"{HEADER},age,gender\n{HIGH_RISK_LINE},old,x\n",
    f"{HEADER}\nMale\n \n,,,\n",
    f"{HEADER}\n{LOW_RISK_LINE},\n",
    f'{HEADER}\n{LOW_RISK_LINE}\nMa"le",1\n',
    f'{HEADER}\n"Male"x,1\n',
    f'{HEADER}\n "Male",1\n',
    f'{HEADER}\n{LOW_RISK_LINE}\n"Male,1\n{LOW_RISK_LINE}\n',
    f'"{HEADER}\n{LOW_RISK_LINE}\n',
    f"{HEADER.lower()}\n{LOW_RISK_LINE}\n",
    f" {HEADER.replace('bmi', 'BMI')}\n",
    f"{HEADER}\n" + f"{LOW_RISK_LINE}\n" * 40 + "Male,12d\n",
    f"{HEADER}\nMale,1e999\n",
    f"{HEADER}\n"
    + "".join(f"Male,{i % 97},0,0,never,30,{4 + i % 5},150\n\n" for i in range(2_300)),
    f"{HEADER}\n{LOW_RISK_LINE}\n".encode("utf-16"),
    f"{HEADER}\n女,50\n".encode("gb18030"),
    f"{HEADER}\n男,50\n".encode("gb18030"),
    f"{HEADER}\n".encode() + b"\xed\xa0\x80,50\n",
]

_ARTIFACT_TEXTS = [
    artifact(),
    f" {artifact(weight_scale=1e-30, extra={'deep': [None]})}\n",
    artifact() + " x",
    artifact() + "]",
    artifact() + "}",
    f"{artifact()},{artifact()}",
    f"[{artifact()}]",
    "null",
    "{}",
    artifact(format=None),
    artifact(weight_scale="0.01"),
    artifact(intercept=True),
    artifact(intercept=None),
    artifact(weights_int8=[1.5] * 8),
    artifact(weights_int8=["1"] * 8),
    artifact(weights_int8=[None] * 8),
    artifact(weights_int8=[1] * 7 + [None]),
    artifact(weights_int8=[-128] * 8),
    artifact(weights_int8=[10**30] * 8),
    artifact(weights_int8=5),
    artifact(weights_int8=[]),
]

_PROBABILITIES = (
    0.0,
    -0.0,
    1.0,
    0.5,
    0.7,
    0.69996,
    0.03125,
    0.4,
    0.6,
    0.4999999999,
    5e-324,
    math.nan,
    -1.0,
    1.1,
    None,
)

EDGE_CASE_ROWS = {
    "screenings": _EDGE_CASE_RECORDS,
    "intake_records": [
        *_EDGE_CASE_RECORDS,
        make_record(15, gender="never seen", smoking_history="Female"),
    ],
    "form_posts": [
        {"post_id": 1, "received_at": NOON},
        *[make_post(2, clinic_id=None, posted_at=None, gender=" NA ")] * 3,
        *[
            make_post(
                3,
                hypertension="1.0",
                heart_disease=f"{IDEOGRAPHIC_SPACE}1",
                smoking_history=NO_BREAK_SPACE,
            )
        ]
        * 2,
        *(make_post(10 + i, bmi=text) for i, text in enumerate(_NUMBER_TEXTS)),
    ],
    "uploads": [
        *(
            make_upload(i, content, clinic_id=i or None)
            for i, content in enumerate(EDGE_CASE_FILES)
        ),
        *(
            make_upload(100 + i, f"{HEADER}\n{HIGH_RISK_LINE}", clinic_id=None)
            for i in range(2)
        ),
        *(
            make_upload(-20_000 + i, f"{HEADER}\n{HIGH_RISK_LINE}", file_name=name)
            for i, name in enumerate(
                [None, "", "csv", ".CsV", "a.csv ", "a.csv.XLSM", "a.csv\n"]
            )
        ),
    ],
    "past_scores": [
        *(score(i, probability, i % 2) for i, probability in enumerate(_PROBABILITIES)),
        *(
            score(20 + i, probability, 1 - i % 2, split="test")
            for i, probability in enumerate(_PROBABILITIES)
        ),
        *(
            score(40 + i, 0.45, 1, "only_test", "test") | {"record_id": 1}
            for i in range(3)
        ),
        score(50, 0.3, 1, "only_validation"),
        score(51, 0.3, 1, split="train"),
        score(52, 0.3, None),
        score(53, 0.3, 2),
    ],
    "int8_artifacts": [
        *(
            {
                "artifact_name": f"made_up_{i}",
                "model_name": "logistic_model",
                "artifact_json": text,
            }
            for i, text in enumerate(_ARTIFACT_TEXTS)
        ),
        {
            "artifact_name": "for trees",
            "model_name": "best_model",
            "artifact_json": artifact(),
        },
    ],
    "lineitem": [
        {"l_orderkey": 1},
        {"l_orderkey": 1, "l_quantity": math.nan, "l_returnflag": " A", "l_tax": -0.0},
    ],
}
