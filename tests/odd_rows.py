"""Synthetic edge-case rows, deliberately malformed in every way the table schemas allow."""

from math import inf, nan

from tests.support import FIXED_TIMESTAMP, make_intake_record, make_ticket

LARGE_ID = 2**53 + 1

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\u00a0\u001c",
    "123...",
    "Can't open #991 see http://x.example/a NOW!!!",
    "mail a1@b.example &amp; <b>wait</b> 10.0.0.1 @home home@ @@@",
    "love it <3 thanks\n<br> bye, and an unclosed <tag",
    "Café T-Shirt İstanbul \u212a \U0001d400\U0001f600 &é; knives boxes children policies",
    "REFUND\u2028money back credit\u00a0card",
    "invoice " * 400,
]
NUMERIC_STRINGS = [
    "+07",
    ".5",
    "3.",
    " 1E2 ",
    "1e999",
    "1e19",
    "12d",
    "\t4",
    ".",
    "",
    "\u0663",
]


def make_weighted_words(*entries: tuple) -> list[dict]:
    return [{"word": word, "weight": weight} for word, weight in entries]


EDGE_CASE_ROWS = {
    "tickets": [
        *[
            make_ticket(LARGE_ID + index, f"ODD-{index}", text, priority="high")
            for index, text in enumerate(EDGE_CASE_TEXTS)
        ],
        make_ticket(
            LARGE_ID + 20,
            "ODD-twice",
            "the later row of a repeated key",
            channel="chat",
        ),
        make_ticket(
            -5, "ODD-twice", None, channel=None, region="\u3000Île de France\n"
        ),
        make_ticket(
            LARGE_ID + 21,
            "odd-twice",
            "keys differ in case only",
            channel=" NaN ",
            product_category="",
        ),
        make_ticket(
            LARGE_ID + 22,
            "",
            "an empty key and odd labels",
            department="Billing ",
            priority="all",
        ),
        *[
            make_ticket(
                LARGE_ID + 30 + index, f"ODD-copy-{index}", "parcel never arrived today"
            )
            for index in range(12)
        ],
    ],
    "customer_metrics": [
        {
            "id": LARGE_ID + 1,
            "ticket_id": "ODD-twice",
            "total_orders": 3,
            "loyalty_tier": "GOLD",
        },
        {
            "id": LARGE_ID,
            "ticket_id": "ODD-twice",
            "total_orders": -1,
            "days_since_last_order": -1,
            "total_spent": nan,
        },
        {
            "id": LARGE_ID + 2,
            "ticket_id": "ODD-4",
            "total_spent": inf,
            "avg_order_value": -inf,
            "account_age_days": -30,
        },
        {"id": LARGE_ID + 3, "ticket_id": "no such ticket", "loyalty_tier": "orphan"},
    ],
    "ticket_metadata": [
        {
            "id": LARGE_ID,
            "ticket_id": "ODD-twice",
            "sentiment_score": nan,
            "response_time_hours": 9_000.0,
        },
        {"id": LARGE_ID + 1, "ticket_id": "ODD-twice", "sentiment_score": 0.5},
        {"id": LARGE_ID + 2, "ticket_id": "ODD-2", "word_count_raw": 0},
    ],
    "ticket_intake": [
        {"record_id": LARGE_ID, "received_at": FIXED_TIMESTAMP},
        make_intake_record(LARGE_ID + 1, None),
        make_intake_record(LARGE_ID + 2, "NEW-1", priority=None),
        *[
            make_intake_record(LARGE_ID + 3 + index, "NEW-1", created_at=date)
            for index, date in enumerate(
                [
                    "2026-02-30",
                    "2026-1-5",
                    "2026-01-05\n",
                    "0000-01-01",
                    None,
                    "2024-02-29",
                ]
            )
        ],
        *[
            make_intake_record(
                -7,
                "NEW-1",
                {"total_orders": "-1", "loyalty_tier": "diamond"},
                ticket_text=EDGE_CASE_TEXTS[7],
            )
        ]
        * 2,
        make_intake_record(LARGE_ID + 10, "ODD-twice"),
        *[
            make_intake_record(
                LARGE_ID + 20 + index,
                f"NEW-n{index}",
                {"total_orders": number, "total_spent": number},
            )
            for index, number in enumerate(NUMERIC_STRINGS)
        ],
    ],
    "live_texts": [
        {
            "request_id": LARGE_ID + index,
            "submitted_at": FIXED_TIMESTAMP,
            "ticket_text": text,
        }
        for index, text in enumerate(
            [*EDGE_CASE_TEXTS, "Parcel never arrived", "ARRIVED,  never parcel"]
        )
    ]
    * 2,
    "explain_requests": [
        {
            "request_id": LARGE_ID + index,
            "submitted_at": FIXED_TIMESTAMP,
            "ticket_text": text,
        }
        for index, text in enumerate(
            [None, " ", "?!", "zzz qqq", "Refund", "The refund for my order is late"]
        )
    ],
    "member_scores": [
        {
            "case_id": LARGE_ID + case,
            "model": model,
            "scored_at": FIXED_TIMESTAMP,
            "probabilities": probabilities,
        }
        for case, model, probabilities in [
            (0, "knn", None),
            (0, "svm", [0.5, 0.5]),
            (1, "knn", [0, 0, 0, 0, None, 1]),
            (1, "svm", [0, 0, nan, 0, 0, 1]),
            (1, "decision_tree", [0, 0, 0, -0.1, 0, 1]),
            (1, "never right", [0, 0, 0, 0, 0, 0]),
            (2, "knn", [0, 0, 0, 0, 0.5, 0.5]),
            (2, "KNN", [0, 0.5, 0, 0, 0, 0.5]),
            (3, "knn", [0.3, 0.1, 0, 0, 0, 0]),
            (3, "svm", [0.0, 0.2, 0, 0, 0, 0]),
            (4, "never confirmed", [1, 1, 1, 1, 1, 1]),
        ]
    ]
    * 2,
    "case_labels": [
        {"case_id": LARGE_ID + case, "department": label}
        for case, label in enumerate(["billing", "returns", "billing", None, "Billing"])
    ],
    "explanation_log": [
        {
            "explanation_id": LARGE_ID,
            "explained_at": FIXED_TIMESTAMP,
            "predicted_label": "all",
            "confidence": nan,
            "lime_r2": inf,
        },
        {
            "explanation_id": LARGE_ID + 1,
            "explained_at": FIXED_TIMESTAMP,
            "predicted_label": "billing",
            "confidence": 0.5,
            "lime_words": [
                None,
                *make_weighted_words(
                    (None, 1),
                    ("a", nan),
                    ("Refund", -0.5),
                    ("Refund", 0.5),
                    ("charge", 0),
                ),
            ],
            "shap_words": make_weighted_words(
                ("refund", 0.5),
                ("charge", -0.5),
                ("", 1),
                ("b", inf),
                ("\U0001f600", 1),
                ("\ufb01", 1),
            ),
        },
    ]
    * 2,
    "stop_words": [{"word": ""}, {"word": "The"}, {"word": "it's"}],
    "noun_lexicon": [
        {"noun": "", "irregular_form": "mail"},
        {"noun": "Wait"},
        {"noun": "by\n", "irregular_form": "bye"},
    ],
    "feature_masks": [
        {"mask_id": LARGE_ID, "features": [None, "escalated", "ESCALATED", "escalated"]}
    ],
}
