"""A small values-only spreadsheet (.xlsx) writer and reader on ``zipfile`` and ``xml``.

It handles what the reports need: named sheets of rows with text, numbers and empty cells,
no styles or formulas. Sheet names follow the format's limits (31 characters, no ``[]:*?/\\``).
Used inside Spark tasks, one workbook per task.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from typing import IO
from xml.sax.saxutils import escape
from xml.etree import ElementTree as ET

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
_BAD_SHEET_CHARS = re.compile(r"[\[\]:*?/\\]")
MAX_ROWS = 1_048_576


def sheet_title(name: str) -> str:
    """A valid sheet name: forbidden characters replaced, at most 31 characters, never empty."""
    return (_BAD_SHEET_CHARS.sub("_", name or "Sheet")[:31]) or "Sheet"


def _col(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and value == value and value not in (float("inf"), float("-inf")):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    text = escape(str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _sheet_xml(rows) -> str:
    out = [f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_NS}"><sheetData>']
    for r, row in enumerate(rows, start=1):
        cells = "".join(_cell(f"{_col(c)}{r}", v) for c, v in enumerate(row))
        out.append(f'<row r="{r}">{cells}</row>')
    out.append("</sheetData></worksheet>")
    return "".join(out)


def write_workbook(sheets: list[tuple[str, list[list]]]) -> bytes:
    """Bytes of a workbook with the given (name, rows) sheets, in order."""
    names, seen = [], set()
    for name, rows in sheets:
        if len(rows) > MAX_ROWS:
            raise ValueError(f"sheet {name!r} has {len(rows)} rows, more than a sheet holds")
        title = sheet_title(name)
        base, n = title, 1
        while title.lower() in seen:
            n += 1
            title = f"{base[:28]}~{n}"
        seen.add(title.lower())
        names.append(title)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        z.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            f"{overrides}</Types>",
        )
        z.writestr(
            "_rels/.rels",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{_PKG}">'
            '<Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
            'Target="xl/workbook.xml"/></Relationships>',
        )
        sheet_entries = "".join(
            f'<sheet name="{escape(t)}" sheetId="{i}" r:id="rId{i}"/>' for i, t in enumerate(names, start=1)
        )
        z.writestr(
            "xl/workbook.xml",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="{_NS}" xmlns:r="{_REL}">'
            f"<sheets>{sheet_entries}</sheets></workbook>",
        )
        rels = "".join(
            f'<Relationship Id="rId{i}" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            f'Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{_PKG}">{rels}</Relationships>',
        )
        for i, (_, rows) in enumerate(sheets, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", _sheet_xml(rows))
    return buf.getvalue()


def _ref_col(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _each(stream: IO[bytes], tag: str) -> Iterator[ET.Element]:
    """Elements with this tag, each dropped once it is read, so that a long file takes little memory."""
    above: list[ET.Element] = []
    for event, node in ET.iterparse(stream, events=("start", "end")):
        if event == "start":
            above.append(node)
            continue
        above.pop()
        if node.tag == f"{{{_NS}}}{tag}":
            yield node
            if above:
                above[-1].clear()


def read_sheet(data: bytes, sheet: str | None = None) -> list[list]:
    """Rows of one sheet (by name, or the first) as lists of text, numbers and None."""
    return list(sheet_rows(data, sheet))


def sheet_rows(data: bytes, sheet: str | None = None) -> Iterator[list]:
    """The rows of ``read_sheet`` one at a time, without the whole sheet in memory."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        chosen = None
        for s in wb.iter(f"{{{_NS}}}sheet"):
            if sheet is None or s.get("name") == sheet:
                chosen = targets[s.get(f"{{{_REL}}}id")]
                break
        if chosen is None:
            raise KeyError(f"no sheet named {sheet!r}")
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as stream:
                for si in _each(stream, "si"):
                    shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS}}}t")))
        path = chosen.lstrip("/")
        path = path if path.startswith("xl/") else f"xl/{path}"
        with z.open(path) as stream:
            for row in _each(stream, "row"):
                yield _row_values(row, shared)


def _row_values(row: ET.Element, shared: list[str]) -> list:
    values: list = []
    for c in row.iter(f"{{{_NS}}}c"):
        idx = _ref_col(c.get("r", "")) if c.get("r") else len(values)
        while len(values) < idx:
            values.append(None)
        kind = c.get("t")
        v = c.find(f"{{{_NS}}}v")
        if kind == "inlineStr":
            value = "".join(t.text or "" for t in c.iter(f"{{{_NS}}}t"))
        elif kind == "s":
            value = shared[int(v.text)]
        elif kind == "b":
            value = v.text == "1"
        elif kind == "str":
            value = v.text if v is not None else None
        elif v is None:
            value = None
        else:
            text = v.text
            value = float(text) if any(ch in text for ch in ".eE") else int(text)
        values.append(value)
    return values
