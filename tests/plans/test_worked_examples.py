"""Test each business rule against manually calculated expected values. All names and text are synthetic."""

from decimal import Decimal
from pathlib import Path

import pytest

from deskmill import catalog
from deskmill.plans.sales.leads import load_lead_conversion
from tests.support.feeds import sheet
from tests.support.frames import at, on, rows

STAFF = sheet(
    "dotacion",
    ["202605", "10", "1", "Ana Paz", "Antigua"],
    ["202606", "11", "1", "Ana Paz", "Triadas"],
    ["202606", "22", "2", "Beto Rey", "Usuarios"],
    ["202606", "33", "3", "Ciro Sol", "Carterizados"],
)


@pytest.fixture
def run(spark, land):
    """Return a callable that runs a catalog query on only the given rows: ``run("query", feed=[...])``."""
    queries = catalog.queries()
    return lambda name, **feeds: queries[name](spark, land(**feeds).folder)


def cases(*case_fields: dict) -> list[dict]:
    return [{"case_id": case_id, **case} for case_id, case in enumerate(case_fields, 1)]


def customer(month: str, tax_id: str, **overrides) -> dict:
    return {"snapshot_date": on(f"2026-{month}-01"), "tax_id": tax_id, **overrides}


def make_case_change(
    case_id: int, value: str, time: str = "2026-06-02 10:00", **overrides
) -> dict:
    fields = {"feed": "historial", "field_name": "Estado", "new_value": value}
    return {"case_id": case_id, "logged_at": at(time), **fields, **overrides}


def test_caller_identity_uses_first_matching_source(run):
    def call(phone: str | None, tax_id: str | None = None, day: int = 1) -> dict:
        return {
            "phone": phone,
            "tax_id": tax_id,
            "start_at": at(f"2026-06-0{day} 10:00"),
        }

    expected = [
        (call("+56900000001", "sin rut"), "5K", "contact"),
        (call("0900000002"), "22", "same_day"),
        (call("900000003"), "31", "unique"),
        (call("900000004"), "42", "any"),
        (call("900000005"), "51", "mobile"),
        (call("900000006"), "62", "fixed"),
        (call("900000007"), None, None),
        (call(" "), None, None),
        (call("900000001", "1.000-k"), "1000K", "own"),
    ]
    known_calls = [
        call("900000002", "21"),
        call("56900000002", "22"),
        call("900000002", "29", 2),
        call(" ", "9"),
    ]
    known_calls += [call("900000003", "31", 2), call("900000003", "3-1", 3)]
    known_calls += [call("900000004", "42", 2), call("900000004", "41", 3)]
    lines = [
        ("MOVIL", 4, "49"),
        ("MOVIL", 5, "51"),
        ("FIJO", 5, "59"),
        ("FIJO", 6, "61"),
        ("FIJO", 6, "62"),
    ]
    result_df = run(
        "caller_identity",
        traffic=[contact for contact, _, _ in expected] + known_calls,
        sheet_rows=sheet(
            "contactos",
            ["c", "4-1", "", "", "900000001"],
            ["d", "5-k", "", "", None, " 900000001.0"],
        ),
        installed_base=[
            {"kind": kind, "phone": f"90000000{suffix}", "tax_id": owner}
            for kind, suffix, owner in lines
        ],
    )
    assert [row[1:] for row in rows(result_df)[: len(expected)]] == [
        row[1:] for row in expected
    ]


def test_sla_lookup_uses_most_specific_matching_rule(run):
    join_keys = ("business_line", "reason", "topic", "subtopic")
    rules = [
        ("Fija", "Baja", "T", "S", 9, "Horas", "Laboral", "No vigente"),
        ("FIJA ", "baja", "T", "S", 4, "Horas", "Laboral", "Vigente"),
        ("Fija", "Baja", "T", "S", 5, "Horas", "Laboral", "Vigente"),
        (None, "Baja", "T", "S", 2, "Dias", "Laboral", "Vigente"),
        ("", "Baja", None, "", 3, "Horas", "Calendario", "Vigente"),
        ("Datos", "Baja", "T", "S", 7, "Horas", None, "Vigente"),
        (None, "Alta", None, None, None, "Dias", "Laboral", "Vigente"),
    ]
    expected = {
        ("Fija", "Baja", "T", "S"): (1, 2, "Laboral", 4),
        ("Móvil", "BAJA ", "t", "s"): (2, 4, "Laboral", 18),
        ("Fija", "Baja", "T", None): (3, 5, "Calendario", 72),
        ("Datos", "Baja", "T", "S"): (1, 6, "Laboral", 18),
        ("Fija", "Alta", "T", "S"): (3, 7, "Laboral", None),
        ("Fija", None, "T", "S"): (None, None, "Calendario", 24),
    }
    result_df = run(
        "sla_rule_lookup",
        sla_rules=[
            dict(zip((*join_keys, "sla", "sla_unit", "sla_mode", "rule_state"), rule))
            for rule in rules
        ],
        case_extracts=cases(*(dict(zip(join_keys, values)) for values in expected)),
    )
    assert [row[1:] for row in rows(result_df)] == list(expected.values())


def test_owner_is_attributed_by_comment_transition_ownership_or_portfolio(run):
    expected = [
        ({"status": "Cerrado"}, "COMMENT", "22"),
        ({"status": "Cerrado", "owner_name": "Ana Paz"}, "TRANSITION", "33"),
        ({"status": "Nuevo", "owner_name": " ANA\u00a0PAZ"}, "OWNER", "11"),
        (
            {
                "status": "Nuevo",
                "owner_name": "Cola",
                "origin": "Correo",
                "tax_id": "1-k",
            },
            "PORTFOLIO",
            "22",
        ),
        ({"status": "Nuevo", "origin": "Chat", "tax_id": "1-k"}, "EXTERNAL", None),
        (
            {
                "status": "Cerrado",
                "owner_name": "Ana Paz",
                "origin": "Correo",
                "tax_id": "1-k",
            },
            "EXTERNAL",
            None,
        ),
    ]
    comments = [
        (1, "06-01", "[33]"),
        (1, "06-02", "[11] [22]"),
        (1, "06-03", "[99]"),
        (3, "05-31", "[22]"),
    ]
    log = [
        {"case_id": case, "logged_at": at(f"2026-{day}"), "body": body}
        for case, day, body in comments
    ]
    log += [
        make_case_change(case, "Cerrado", author=name)
        for case in (1, 2)
        for name in ("Ana Paz", "Ciro Sol", None)
    ]
    log.append(make_case_change(2, "Cerrado", "2026-06-01", author="Beto Rey"))
    log.append(make_case_change(2, "Resuelto", "2026-06-09", author="Beto Rey"))
    portfolio = [
        customer("06", "1K", owner_name=name) for name in ("Ana Paz", "Beto Rey")
    ]
    feeds = {"case_log": log, "sheet_rows": STAFF, "portfolio_snapshots": portfolio}
    result_df = run(
        "case_owner_attribution",
        case_extracts=cases(*(case for case, _, _ in expected)),
        **feeds,
    )
    assert [row[1:] for row in rows(result_df)] == [row[1:] for row in expected]


def test_reporting_unit_uses_first_matching_rule(run):
    expected = [
        ({"owner_name": "cola especialista", "subject": "[E007]"}, "Especialista"),
        ({"owner_name": "Ana Paz", "created_by": "Ciro Sol"}, "Triadas"),
        ({"created_by": "Ciro Sol"}, "Isla de Retención"),
        (
            {"subject": "[promo] [termo]", "owner_name": "Beto Rey"},
            "Seguimiento termómetro",
        ),
        ({"subject": "[TENTADO] [PROMO"}, "Abordaje carterizado"),
        ({"subject": "[baja por mora] [tentado"}, "Seguimiento tentados"),
        ({"subject": "x [Baja por mora]"}, "Seguimiento baja por mora"),
        ({"subject": "[E008]", "owner_name": "Beto Rey"}, "Usuarios"),
        (
            {"subject": "[E009]", "owner_name": "Ana Paz", "created_by": "Ciro Sol"},
            "Seguimiento de encuestas Triadas",
        ),
        (
            {"subject": "[E013]", "created_by": "Ciro\u00a0Sol "},
            "Seguimiento de encuestas Carterizados",
        ),
        ({"subject": "[E011]"}, "Seguimiento de encuestas Otros"),
        ({"subject": "[E010]", "created_by": "Ciro Sol"}, "Carterizados"),
        ({"owner_name": "Cola Especialista"}, "Externo"),
    ]
    log = [
        make_case_change(case, queue)
        for case in (1, 2, 3)
        for queue in (" Cola Especialista", "COLA RETENCIÓN")
    ]
    extracts = cases(*(case for case, _ in expected))
    result_df = run(
        "case_reporting_view", case_extracts=extracts, case_log=log, sheet_rows=STAFF
    )
    assert [unit for _, unit in rows(result_df)] == [unit for _, unit in expected]


def test_case_classification_applies_default_and_custom_rules(spark, land):
    expected = [
        (
            "MÓVIL ",
            {"origin": "chat", "tax_id": "1-k"},
            "Móviles",
            "VOZ",
            "Chat/WhatsApp",
            "Triadas",
        ),
        (
            "Movil",
            {"origin": "Llamada", "parent_case_id": 1},
            "Otros",
            "VOZ",
            "Chat/WhatsApp",
            "Externo",
        ),
        (
            "Datos",
            {"origin": "Call center", "tax_id": "2"},
            "Otros",
            "DATOS",
            "Llamada",
            "Carterizados",
        ),
        (
            " ",
            {"created_by": "Buzón automático", "tax_id": "3"},
            None,
            "VOZ",
            "Email2case",
            "Externo",
        ),
        ("Fibra", {"origin": "Portal"}, "Fija", "VOZ", "Web", "Externo"),
        (None, {}, None, None, "Correo", "Externo"),
    ]
    portfolio = [
        ("06", "1K", "Top Triadas"),
        ("06", "2", "Norte"),
        ("05", "3", "Norte"),
    ]
    landing = land(
        case_extracts=cases(
            *({"business_line": line, **case} for line, case, *_ in expected)
        ),
        portfolio_snapshots=[
            customer(month, tax_id, sub_segment=unit)
            for month, tax_id, unit in portfolio
        ],
    )
    rules = "attribute;value;label\nline_group;fibra;Fija\nchannel;Portal;Web"
    Path(landing.folder, "case_groups.csv").write_text(rules)
    result_df = catalog.queries()["case_classification"](spark, landing.folder)
    assert [row[1:] for row in rows(result_df.drop("in_portfolio"))] == [
        row[2:] for row in expected
    ]
    assert rows(result_df.where("in_portfolio"), "case_id") == [(1,), (3,)]


def test_folios_are_parsed_from_marked_tokens_on_first_labelled_line(run):
    descriptions = [
        "x folio nc: [1-1][22];NC_3 plain\u00a0[22] [] FOLIO_2\nFOLIO NC [9]",
        "Folio_NC? 5",
        "[7]",
        None,
    ]
    result_df = run(
        "credit_note_folios",
        case_extracts=cases(*({"description": text} for text in descriptions)),
    )
    assert rows(result_df) == [(1, 1, "11"), (1, 2, "22"), (1, 3, "NC_3"), (1, 4, "22")]


def test_cause_codes_are_parsed_by_position_and_first_digit(run):
    descriptions = [
        "<10-01> <3a> <2b> <2c> Detalle de la NC: cobro; doble \r\nmore",
        "<<2001> <x> <3a>",
        "<> <3a> DETALLE DE LA NC",
        "<100> <3a>",
    ]
    result_df = run(
        "credit_note_causes",
        case_extracts=cases(*({"description": text} for text in descriptions)),
    )
    expected = [
        (1, "1001", "3a", "2b", "cobro, doble"),
        (2, "2001", None, "2001", None),
        (3, None, "3a", None, ""),
    ]
    assert rows(result_df) == expected


def test_backlog_age_increases_daily(run):
    extracts = cases(
        {"opened_at": at("2025-12-25 23:00")},
        {
            "opened_at": at("2026-01-01"),
            "resolved_at": at("2026-01-03"),
            "closed_at": at("2026-01-09"),
        },
        {
            "opened_at": at("2026-01-02"),
            "closed_at": at("2025-01-01"),
            "business_line": " ",
        },
        {"opened_at": None, "business_line": "Fija"},
    )
    actual = rows(run("case_backlog_daily", case_extracts=extracts))
    assert len(actual) == 181
    assert [row[1:] for row in actual[:3]] == [
        ("-", 1, 0, 2, 0, 3.5),
        ("-", 1, 1, 2, 1, 4.5),
        ("-", 0, 1, 1, 1, 9.0),
    ]


def test_status_durations_merge_repeated_statuses_and_measure_open_intervals_to_now(
    run,
):
    log = [
        make_case_change(1, "Nuevo", "2026-06-01 10:00:00.5"),
        make_case_change(1, " Nuevo", "2026-06-02"),
    ]
    log += [
        make_case_change(1, "Cerrado", "2026-06-03"),
        make_case_change(1, "Abierto", "2026-06-03"),
    ]
    log += [
        make_case_change(2, "Nuevo", "2026-07-01 11:00"),
        make_case_change(2, "Cerrado", "2026-07-02"),
    ]
    assert rows(run("case_status_durations", case_log=log).drop("entered_at")) == [
        (1, 1, "Nuevo", at("2026-06-03"), 38 * 3600 - 1),
        (1, 2, "Cerrado", None, None),
        (2, 1, "Nuevo", None, 3600),
    ]


def test_case_closed_within_sla_on_non_business_day_is_not_overdue(run):
    friday = {"status": "Cerrado", "opened_at": at("2026-06-05 10:00")}
    extracts = cases(
        {**friday, "closed_at": at("2026-06-06 11:00")},
        {**friday, "closed_at": at("2026-06-08 09:30")},
    )
    detail_df = run("sla_deadline_detail", case_extracts=extracts)
    actual = rows(detail_df, "deadline_status", "overdue_minutes", "overdue_hours")
    assert actual == [
        ("ATENDIDO DENTRO DE PLAZO", 0, 0),
        ("ATENDIDO FUERA DE PLAZO", 30, Decimal("0.5")),
    ]


def test_resolution_rates_track_repeat_contacts_across_seats_and_months(run):
    contacts = [
        ("05-31 23:50", "A", "VOICE"),
        ("06-01 00:20", "B", "VOICE"),
        ("06-02 00:20:01", "A", "VOICE"),
    ]
    traffic = [
        {
            "agent_start_at": at(f"2026-{time}"),
            "login_id": seat,
            "media": media,
            "phone": "912345678",
            "pcrc": "q",
        }
        for time, seat, media in [*contacts, ("06-02 00:21", "A", "CHAT")]
    ]
    assert rows(
        run("resolution_rates", traffic=traffic)
        .where("queue IS NOT NULL")
        .drop("queue")
    ) == [
        (202605, "A", 1, 0.0, 0.0, 0.0),
        (202605, None, 1, 0.0, 0.0, 0.0),
        (202606, "A", 2, 1.0, 1.0, 1.0),
        (202606, "B", 1, 1.0, 1.0, 0.0),
        (202606, None, 3, 1.0, 1.0, 2 / 3),
    ]


def test_scorecard_attributes_activity_by_as_of_seat_assignment(run):
    occupants = [(2, "5"), (2, "7"), (3, "n/a"), (4, "8")]
    calls = [(1, 99), (2, 60), (3, 120), (3, -1), (4, None)]
    answers = [(1, 1), (1, 5), (2, 4), (3, 3), (4, 2), (5, 9)]
    result_df = run(
        "agent_scorecard",
        seat_days=[
            {
                "snapshot_date": on(f"2026-06-0{n}"),
                "seat_id": " 51030001",
                "employee_id": emp,
            }
            for n, emp in occupants
        ],
        traffic=[
            {
                "agent_start_at": at(f"2026-06-0{n}"),
                "login_id": "51030001x",
                "t_talk": secs,
            }
            for n, secs in calls
        ],
        survey_answers=[
            {
                "survey_id": survey_id,
                "event_at": at("2026-06-03"),
                "agent_id": "51030001.0",
                "r_agent": score,
            }
            for survey_id, score in answers
        ],
    )
    assert rows(result_df) == [
        ("00000007", 202606, 3, 5, 90.0, 0.25),
        ("00000008", 202606, 1, 0, None, None),
    ]


def test_interval_staffing_joins_first_record_per_seat_with_offered_contacts(run):
    records = [
        ("9:00", "a", 1800, 900),
        (" 09:15", " a", 1800, 0),
        ("9:00", "b", 600, None),
        ("9:30", "a", 0, 5),
    ]
    defaults = {"yr": 2026, "mon": 6, "dy": 1, "pcrc": "q", "t_acw": 150}
    intervals = [
        {**defaults, **dict(zip(("slot", "login_id", "t_login", "t_talk"), record))}
        for record in records
    ]
    contacts = [
        ("ATENDIDA", "09:29:59"),
        ("ABANDONO", "09:00"),
        ("TRANSFER", "09:00"),
        ("ABANDONO", "10:00"),
    ]
    traffic = [
        {"feed": feed, "start_at": at(f"2026-06-01 {time}"), "pcrc": "Q"}
        for feed, time in contacts
    ]
    actual = rows(run("interval_staffing", agent_intervals=intervals, traffic=traffic))
    assert [row[2:] for row in actual] == [
        (2, 0.5, 2, 1),
        (1, None, 0, 0),
        (0, None, 1, 1),
    ]


def test_previous_score_is_latest_valid_score_in_three_month_lookback(run):
    web = [
        ("1", "03-01 00:00", 3),
        ("2", "02-28 23:59", 3),
        ("3", "06-15 23:00", 4),
        ("3", "06-15 23:00", 5),
    ]
    web += [("3", "06-15 23:30", 11), ("3", "06-16 00:00", 6), ("x", "06-01 00:00", 7)]
    answers = [
        {"channel": "WEB", "tax_id": tax_id, "answered_at": at(f"2026-{ts}"), "nps": n}
        for tax_id, ts, n in web
    ]
    answers += [
        {"tax_id": tax_id, "answered_at": at("2026-06-15 10:00")}
        for tax_id in ("1.", "2", "3", "x")
    ]
    df = run(
        "survey_previous_score",
        survey_answers=[{"survey_id": n, **row} for n, row in enumerate(answers, 1)],
    )
    assert rows(df.drop("web_answered_at")) == [
        (8, 1, 3),
        (9, None, None),
        (10, 4, 5),
        (11, None, None),
    ]


def test_schedule_collisions_group_weekdays_by_exact_set_of_datasets(run):
    def dataset(
        dataset_id: int,
        days: list[str],
        time: str,
        workspace: int = 1,
        enabled: bool = True,
    ) -> dict:
        schedule = {"enabled": enabled, "days": days, "times": [time], "zone": "UTC"}
        return {
            "dataset_id": dataset_id,
            "workspace_id": workspace,
            "schedule": schedule,
        }

    mon_to_wed = ["Monday", "Tuesday", "Wednesday"]
    polls = [
        dataset(10, mon_to_wed, "15:00"),
        dataset(9, mon_to_wed, "15:10"),
        dataset(3, ["Tuesday"], "14:56"),
    ]
    polls += [
        dataset(4, mon_to_wed, "15:00", workspace=2),
        dataset(5, mon_to_wed, "15:00", enabled=False),
    ]
    result_df = run(
        "schedule_collisions",
        refresh_extracts=[*polls, dataset(6, mon_to_wed, "14:55", workspace=2)],
    )
    assert rows(result_df) == [
        (1, "10:00", "3 | 9 | 10", 3, [2]),
        (1, "10:00", "9 | 10", 2, [1, 3]),
    ]


def test_mail_response_time_uses_next_reply_in_same_thread(run):
    messages = [
        ("Entrada", "c", "01T10:00", None),
        ("Salida", "c", "01T10:00", None),
        ("Entrada", " C", "02T10:00", None),
        ("Entrada", "c", "02T11:00", "No entregable: hola"),
        ("Entrada", None, "02T12:00", None),
        ("Salida", None, "02T13:00", None),
        ("Salida", "c", "03T10:00", None),
    ]
    mail_log = [
        {
            "direction": direction,
            "conversation_id": thread,
            "utc_text": f"2026-06-{time}:00Z",
            "subject": subject,
        }
        | {"message_id": str(n)}
        for n, (direction, thread, time, subject) in enumerate(messages)
    ]
    result_df = run("mail_response_times", mail_log=mail_log)
    assert rows(result_df) == [(202606, "sm1@mesa.example", 3, 2, 1, 2160.0, 2736.0)]


def test_cancellations_compare_accounts_month_over_month(run):
    snapshots = [("202604", "2026-05-01", "aabcd"), ("202605", "2026-06-01", "bcdef")]
    lines = [
        {
            "period": period,
            "loaded_on": on(day),
            "kind": "FIJO",
            "product": "VOZ",
            "account": account,
            "quantity": "1",
        }
        for period, day, accounts in snapshots
        for account in accounts
    ]
    assert rows(
        run("line_cancellations", installed_base=lines).drop("kind", "product")
    ) == [(202605, 4, 1, 2, 5, 0.25)]


def test_lead_conversion_reconciles_lead_and_order_counts(land, warehouse):
    leads = [
        ["1/3/2026", "7", "1000001-1"],
        ["1/3/2026", "8", "10000011"],
        ["1/3/2026", "7"],
        ["1/3/2026", "7"],
    ]
    leads += [
        [None, "7", "1000002-1"],
        ["2/3/2026", None, "1000003-1"],
        ["1/3/2026", "x" * 16],
    ]
    orders = [
        ["a", "30/5/2026", None, "1000001-1", status, "2"]
        for status in ("nuevo", "terminado")
    ]
    orders += [
        ["b", "31/5/2026", None, "1000001-1"],
        ["c", "2/3/2026", None, "1000003-1"],
        ["d", "ayer"],
    ]
    metrics = load_lead_conversion(
        land(sheet_rows=sheet("senales", *leads) + sheet("ventas", *orders)), warehouse
    )
    assert metrics["orders"] == {
        "landed": 5,
        "rejected": 1,
        "repeated": 1,
        "credited": 2,
        "without_lead": 1,
    }
    expected_counts = {
        "landed": 7,
        "rejected": 1,
        "repeated": 1,
        "counted": 5,
        "converted": 2,
        "won": 1,
    }
    assert metrics["leads"] == expected_counts | {
        "without_agent": 1,
        "without_date": 1,
        "without_customer": 2,
    }
    funnel = rows(
        warehouse.table("sales_lead_conversion").read(),
        "employee_id",
        "period",
        "leads",
        "units_sold",
    )
    assert funnel == [("7", 202603, 3, 2), ("7", None, 1, 0), (None, 202603, 1, 0)]
