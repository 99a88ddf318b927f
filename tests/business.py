"""A small hand-written CRM export in which each row covers one load rule. All names are fictional."""

from tallyhouse.model.crm import CUSTOMERS, PLANS, SUBSCRIPTIONS, TRANSACTIONS
from tallyhouse.plans.replay import FIRST_CLOCK

# Arrival dates within the load windows of the first and second runs.
EARLY, LATE = "2025-06-01", "2026-03-01"

SAMPLE_EXPORT = {
    CUSTOMERS.export: [
        (1, "Alder Mills", "Norland", "Retail", "2024-01-01", EARLY, EARLY),
        (2, "Birch Labs", "Norland", "Biotech", "2024-01-01", EARLY, EARLY),
        (3, "Cedar Co", "Norland", "Retail", "2024-01-01", EARLY, EARLY),
        (4, "Dune Ltd", "Norland", None, "2024-01-01", EARLY, EARLY),
        (5, "DUNE LTD", "Norland", "Mining", "2024-01-01", EARLY, EARLY),
        (6, "dune ltd", "Norland", "Mining", "2024-01-01", LATE, LATE),
        (7, "Elm AG", "Norland", "Legal", "2024-01-01", LATE, LATE),
        (8, "Fir Inc", "Norland", "Legal", "2024-01-01", EARLY, FIRST_CLOCK),
        (9, "Gorse", "Norland", "Legal", "2024-01-01", EARLY, EARLY),
    ],
    CUSTOMERS.changes: [
        (
            1,
            1,
            "Alder Mills",
            "Southland",
            "Retail",
            "2024-01-01",
            "2026-02-01 15:00",
            LATE,
        ),
        (2, 2, "BIRCH LABS", "Norland", "Biotech", "2024-01-01", EARLY, LATE),
        (3, 3, "CEDAR CO", "Norland", "Retail", "2023-01-01", LATE, LATE),
        (4, 8, "Fir Inc", None, "Legal", "2024-01-01", LATE, LATE),
        (
            5,
            9,
            "Gorse & Son",
            "Norland",
            "Legal",
            "2024-01-01",
            "2026-02-01",
            "2026-02-01",
        ),
        (6, 9, "Gorse & Sons", "Norland", "Legal", "2024-01-01", LATE, LATE),
    ],
    PLANS.export: [
        (1, "Solo", "Monthly", 1, "Starter", 10, EARLY, EARLY),
        (2, "Team", "Annual", 12, "Enterprise", 100, EARLY, EARLY),
        (3, "Free", "Monthly", 1, "Starter", 0, EARLY, EARLY),
        (4, "Never", "Monthly", 0, "Starter", 10, EARLY, EARLY),
        (5, "Odd", "Weekly", 1, "Platinum", 10, EARLY, EARLY),
        (6, "TEAM", "Annual", 12, "Enterprise", 100, LATE, LATE),
    ],
    PLANS.changes: [(1, 1, "Solo", "Monthly", 1, "Professional", 10, LATE, LATE)],
    SUBSCRIPTIONS.export: [
        (10, 1, 1, "2025-01-15", "2025-02-10", 10, EARLY, EARLY),
        (11, 1, 2, "2026-02-01", None, 100, LATE, LATE),
        (12, 7, 2, "2025-03-01", "2025-03-31", 100, EARLY, EARLY),
        (13, 3, 2, "2023-06-01", "2023-06-30", 100, LATE, LATE),
        (14, 2, 2, "2025-01-01", "2025-01-31", 100, EARLY, EARLY),
        (15, 2, 1, "2025-04-01", None, None, EARLY, EARLY),
    ],
    SUBSCRIPTIONS.changes: [(1, 14, 2, 1, "2025-01-01", "2025-01-31", 100, LATE, LATE)],
    TRANSACTIONS.export: [
        (100, 10, "2025-01-15", "Success", 12, EARLY),
        (101, 10, "2025-01-20", "Refunded", 12, EARLY),
        (102, 10, "2025-02-01", "Failed", 0, EARLY),
        (103, 10, "2025-01-15", "Success", 12, LATE),
        (104, 11, "2026-02-01", "Success", 120, LATE),
        (105, 11, "2026-03-01", "Success", 120, LATE),
        (106, 12, "2025-03-01", "Success", 120, EARLY),
        (107, 13, "2023-06-01", "Success", 120, LATE),
        (108, 14, "2025-01-01", "Success", 120, EARLY),
        (109, 10, "2025-01-16", None, None, EARLY),
    ],
}
