import tracemalloc

from resettle.sinks.xlsx import read_sheet, sheet_rows, sheet_title, write_workbook


def test_values_round_trip_with_odd_text():
    # Made-up cells: accents, markup characters, empty cells, numbers and booleans.
    rows = [["name", "amount", "flag"], ["Energía <ñ> & \"x\"", 12.5, True], [None, -3, False], ["  spaces  ", 1e-7, None]]
    data = write_workbook([("Datos/2021:01", rows), ("Resumen", [["a"], [1]])])
    assert read_sheet(data, sheet_title("Datos/2021:01")) == [
        ["name", "amount", "flag"], ["Energía <ñ> & \"x\"", 12.5, True], [None, -3, False], ["  spaces  ", 1e-7],
    ]
    assert read_sheet(data, "Resumen") == [["a"], [1]]


def test_sheet_titles_are_valid():
    assert sheet_title("a" * 40) == "a" * 31
    assert sheet_title("x[1]?") == "x_1__"


def test_a_long_sheet_is_read_row_by_row():
    data = write_workbook([("long", [[n, f"text {n}", 0.5] for n in range(30_000)])])
    tracemalloc.start()
    try:
        total = sum(row[0] for row in sheet_rows(data, "long"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == sum(range(30_000))
    assert peak < 4_000_000
