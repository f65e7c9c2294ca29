"""Readers for the helpdesk tables, with declared schemas."""

from deskpulse.sources.readers import (
    Database,
    load_roster,
    read_report_requests,
    read_roster,
    read_table,
    read_tickets,
    read_user_emails,
    read_users,
    read_tickets_jdbc,
    read_user_emails_jdbc,
    read_users_jdbc,
    write_tickets_by_week,
)
from deskpulse.sources.schemas import (
    REPORT_REQUESTS,
    ROSTER,
    TICKETS,
    USER_EMAILS,
    USERS,
)

__all__ = [
    "Database",
    "TICKETS",
    "USERS",
    "USER_EMAILS",
    "ROSTER",
    "REPORT_REQUESTS",
    "read_table",
    "read_tickets",
    "read_users",
    "read_user_emails",
    "read_roster",
    "read_report_requests",
    "load_roster",
    "read_tickets_jdbc",
    "read_users_jdbc",
    "read_user_emails_jdbc",
    "write_tickets_by_week",
]
