"""Schemas for the raw feeds and column layouts for the manually maintained sheets.

``line_no`` is a row's position in the landed files and increases with arrival order, so it
serves as the tiebreaker between otherwise equal rows.
"""

FEED_SCHEMAS = {
    "traffic": """
        line_no bigint, feed string, period string, media string, interaction_type string, conn_id string,
        start_at timestamp_ntz, agent_start_at timestamp_ntz, ani string, phone string,
        t_queue int, t_ring int, t_talk int, login_id string, virtual_queue string, tax_id string,
        business_result string, pcrc string""",
    "case_extracts": """
        line_no bigint, case_id bigint, extracted_at timestamp_ntz, status string, opened_at timestamp_ntz,
        resolved_at timestamp_ntz, closed_at timestamp_ntz, modified_at timestamp_ntz, owner_name string,
        parent_case_id bigint, case_type string, origin string, business_line string, reason string,
        topic string, subtopic string, promised_text string, quantity string, created_by string,
        tax_id string, customer_name string, subject string, description string, notes string,
        to_address string, contact_email string, contact_phone string, contact_mobile string""",
    "case_log": """
        case_id bigint, feed string, logged_at timestamp_ntz, author string, field_name string,
        old_value string, new_value string, body string, loaded_at timestamp_ntz""",
    "mail_log": """
        line_no bigint, file_name string, mailbox string, direction string, utc_text string,
        local_text string, contact string, subject string, message_id string, conversation_id string,
        agent_name string""",
    "seat_days": """
        line_no bigint, snapshot_date date, seat_id string, seat_label string, platform string,
        agent_name string, agent_tax_id string, employee_id string, shift_from int, shift_to int""",
    "agent_intervals": """
        line_no bigint, loaded_on date, yr int, mon int, dy int, slot string, pcrc string, login_id string,
        q_answered int, t_login int, t_waiting int, t_talk int, t_hold int, t_acw int, t_outbound int,
        t_consult int, t_training int, t_admin int, t_feedback int, t_break int""",
    "portfolio_snapshots": """
        line_no bigint, snapshot_date date, tax_id string, customer_name string, segment string,
        sub_segment string, owner_seat string, owner_name string, backup_seat string, backup_name string,
        third_seat string, third_name string, supervisor_tax_id string, supervisor_name string,
        premium string, mark int""",
    "installed_base": """
        period string, kind string, tax_id string, segment string, phone string, account string,
        product string, technology string, quantity string, loaded_on date""",
    "survey_answers": """
        line_no bigint, loaded_on date, survey_id bigint, channel string, period string,
        event_at timestamp_ntz, answered_at timestamp_ntz, conn_id string, phone string, tax_id string,
        customer_name string, agent_id string, r_global int, r_agent int, r_solved int, nps int,
        verbatim string""",
    "refresh_extracts": """
        extract_no bigint, extracted_at timestamp_ntz, workspace_id bigint, dataset_id bigint,
        dataset_name string, reports array<string>,
        schedule struct<enabled: boolean, days: array<string>, times: array<string>, zone: string>,
        runs array<struct<
            run_id: bigint, refresh_type: string, status: string,
            start_utc: timestamp_ntz, end_utc: timestamp_ntz,
            attempts: array<struct<attempt_no: int, kind: string>>, error_json: string>>""",
    "sheet_rows": """
        line_no bigint, file_name string, sheet string, row_no int, modified_at timestamp_ntz,
        cells array<string>""",
    "sla_rules": """
        line_no bigint, business_line string, reason string, topic string, subtopic string,
        sla decimal(6,2), sla_unit string, sla_mode string, rule_state string""",
}

# Feeds that a desk is not required to provide.
OPTIONAL_FEED_SCHEMAS = {
    "holidays": "day date",
    "zones": "name string, zone_id string",
    "case_groups": "attribute string, value string, label string",
}

# Column order for each sheet. Columns are mapped by position, regardless of the file's header.
SHEET_LAYOUTS = {
    "ventas": (
        "order_no",
        "entered",
        "enabled",
        "tax_id",
        "status",
        "units",
        "employee_id",
        "supervisor",
        "service",
    ),
    "senales": ("entered", "employee_id", "tax_id", "customer", "service", "remark"),
    "correcciones": ("wrong", "right"),
    "notas_credito": (
        "tax_id",
        "customer",
        "folio",
        "issued",
        "net",
        "vat",
        "total",
        "agent",
    ),
    "contactos": (
        "contact_id",
        "tax_id",
        "name",
        "role",
        "phone",
        "mobile",
        "legal_rep",
        "created",
    ),
    "cambios": ("history_id", "contact_id", "field", "old_value", "new_value"),
    "retenciones": (
        "period",
        "tax_id",
        "service",
        "product",
        "subreason",
        "at_risk",
        "states",
    ),
    "dotacion": (
        "period",
        "employee_id",
        "seat_id",
        "name",
        "unit",
        "previous_unit",
        "joined",
        "left",
    ),
    "bandejas": ("mailbox", "agent", "checked"),
}
