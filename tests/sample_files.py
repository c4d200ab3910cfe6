"""Synthetic test data: ten trips in two CSV extracts, plus station and weather lookups."""

from collections import Counter
from datetime import date
from pathlib import Path

from pedalflow.schemas import TRIP_HEADERS

HEADER = ",".join(TRIP_HEADERS)

STATIONS_CSV = """\
id,name,latitude,longitude
1,Alpha,51.50,-0.10
2,Beta,51.52,-0.12
3,Gamma,,-0.13
"""
WEATHER_CSV = """\
date,tavg,prcp,wind
2021-12-30,10.5,0.0,12.1
2021-12-31,8.25,,9.0
"""
# b2 spans midnight, b4 and b5 have unmatched station IDs, b6 has no rental ID and b9 has no weather record.
FIRST_EXTRACT = f"""\
{HEADER}
1,600,b1,30/12/2021 08:10,2,Beta,30/12/2021 08:00,1,"Alpha, South"
2,1200,b2,31/12/2021 00:10,2,Beta,30/12/2021 23:50,1,"Alpha, North"
3,,b3,30/12/2021 09:10,2,Beta,30/12/2021 09:00,2,Beta
4,300,b4,30/12/2021 10:05,99,Gone,30/12/2021 10:00,1,"Alpha, North"
5,300,b5,30/12/2021 10:05,2,Beta,30/12/2021 10:00,01,"Alpha, North"
,60,b6,30/12/2021 11:01,2,Beta,30/12/2021 11:00,1,"Alpha, North"
7,12.7,b7,31/12/2021 07:01,2,Beta,31/12/2021 07:00,3,Gamma
8,120,b8,31/12/2021 07:02,2,Beta,junk,2,Beta
9,180,b9,01/01/2022 07:03,2,Beta,01/01/2022 07:00,2,Beta
"""
SECOND_EXTRACT = f"""\
{HEADER}
10,240,b10,30/12/2021 12:04,2,Beta,30/12/2021 12:00,1,"Alpha, North"
"""

# Expected contents of the trip and daily tables after loading both extracts.
EXPECTED_BIKE_COUNTS = Counter(zip(["b1", "b2", "b3", "b6", "b7", "b8", "b9", "b10"]))
EXPECTED_DAILY_ROWS = Counter(
    [
        (
            date(2021, 12, 30),
            "1",
            "Alpha, South",
            "51.50, -0.10",
            1860,
            2,
            10.5,
            0.0,
            "12.1",
        ),
        (date(2021, 12, 30), "2", "Beta", "51.52, -0.12", None, 1, 10.5, 0.0, "12.1"),
        (date(2021, 12, 31), "3", "Gamma", None, 12, 1, 8.25, None, "9.0"),
        (
            date(2021, 12, 30),
            "1",
            "Alpha, North",
            "51.50, -0.10",
            240,
            1,
            10.5,
            0.0,
            "12.1",
        ),
    ]
)


class SampleFiles:
    """Test input directory containing the station and weather CSVs and a subdirectory for extracts."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.stations = self.write("stations.csv", STATIONS_CSV)
        self.weather = self.write("weather.csv", WEATHER_CSV)
        self.extracts = str(folder / "hires")
        Path(self.extracts).mkdir()

    def write(self, name: str, text: str) -> str:
        path = self.folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        return str(path)

    def add_extract(self, name: str, text: str) -> str:
        return self.write(f"hires/{name}", text)
