"""Report specifications: what each report decodes, sums and publishes.

The gender and age reports are one computation with different parameters. A ``ReportSpec``
names the task value that selects records, the payload fields to decode (by token position
and prefix width), and the column layout of the observation, totals and report tables.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """One head-count field decoded from the payload.

    ``token`` is the 1-based position of the comma-separated token, ``width`` the number of
    leading characters (the label) dropped before the integer.
    """

    name: str
    token: int
    width: int
    total: str
    share: str


@dataclass(frozen=True)
class ReportSpec:
    """Everything that differs between the gender and the age report."""

    task: str
    fields: tuple[Field, ...]
    people_first: bool
    report_counts: bool
    view: str
    exchange: str
    routing_key: str

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def observation_columns(self) -> list[str]:
        names = self.field_names
        return ["createTime"] + (["peopleNum"] + names if self.people_first else names + ["peopleNum"])

    @property
    def total_columns(self) -> list[str]:
        totals = [f.total for f in self.fields]
        body = ["peopleNum"] + totals if self.people_first else totals + ["peopleNum"]
        return ["time_day", "time_hour"] + body

    @property
    def report_columns(self) -> list[str]:
        counts = [f.total for f in self.fields] if self.report_counts else []
        return ["time_day", "time_hour", "peopleNum"] + counts + [f.share for f in self.fields]

    @property
    def fields_in_token_order(self) -> list[Field]:
        return sorted(self.fields, key=lambda f: f.token)


# Gender payload "male:M,female:F": token 1 minus a 5-character label, token 2 minus 7.
GENDER = ReportSpec(
    task="gender",
    fields=(
        Field("maleNum", 1, 5, "maleNum", "malePercent"),
        Field("femaleNum", 2, 7, "femaleNum", "femalePercent"),
    ),
    people_first=False,
    report_counts=True,
    view="sexPercentOfHourTable",
    exchange="rabbitMQ_sexPercentOfHour",
    routing_key="sexPercentOfHour",
)

# Age payload: three header tokens, then the bands (55+), (0-6), (6-12), (12-18), (18-25),
# (25-40), (40-55). The oldest band is token 4 but comes last in every output table.
AGE = ReportSpec(
    task="age",
    fields=(
        Field("zeroAndSix", 5, 6, "zeroAndSixNum", "zeroAndSixPercent"),
        Field("sixAndTwelve", 6, 7, "sixAndTwelveNum", "sixAndTwelvePercent"),
        Field("twelveAndEighteen", 7, 8, "twelveAndEighteenNum", "twelveAndEighteenPercent"),
        Field("eighteenAndTwentyFive", 8, 8, "eighteenAndTwentyFiveNum", "eighteenAndTwentyFivePercent"),
        Field("twentyFiveAndForty", 9, 8, "twentyFiveAndFortyNum", "twentyFiveAndFortyPercent"),
        Field("fortyAndFiftyFive", 10, 8, "fortyAndFiftyFiveNum", "fortyAndFiftyFivePercent"),
        Field("fiftyFive", 4, 6, "fiftyFiveNum", "fiftyFivePercent"),
    ),
    people_first=True,
    report_counts=False,
    view="agePercentOfHourTable",
    exchange="rabbitMQ_agePercentOfHour",
    routing_key="agePercentOfHour",
)

SPECS = {GENDER.task: GENDER, AGE.task: AGE}


def spec_for(task: str) -> ReportSpec:
    """The spec of a report by its task name, ``gender`` or ``age``."""
    return SPECS[task]
