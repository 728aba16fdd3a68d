"""Prompt templates, built per row as one ``concat`` of literals and columns.

Template text is literal (constant-folded once); only the ticket values
vary.  Missing values are replaced by defaults before they are inserted,
so the words ``None`` or ``null`` never stand in for a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLY_SYSTEM = (
    "You are a senior customer support engineer for a cloud software company. "
    "Write the first reply to a new support ticket and decide its priority.")

REPLY_GUIDELINES = (
    "Guidelines for the reply:\n"
    "1. Greet the customer by name.\n"
    "2. Acknowledge the product and the issue in a tone that fits the detected sentiment.\n"
    "3. Give two or three specific, numbered troubleshooting steps.\n"
    "4. Ask for any details that would help the investigation.\n"
    "5. State when the customer can expect an update: HIGH within 2-4 hours, MEDIUM within "
    "1-2 business days, NORMAL within 2-3 business days.\n"
    "6. Close politely and quote the ticket reference.\n"
    "Keep the reply under 150 words, without contractions or emoji.\n\n"
    "Guidelines for the priority:\n"
    "- HIGH: outages, production systems down, security or data incidents, revenue or contract risk.\n"
    "- MEDIUM: functional problems with limited impact, or negative sentiment without an outage.\n"
    "- NORMAL: questions, enhancements, non-production environments, positive sentiment.")

REPLY_FORMAT = (
    "Answer with one JSON object and nothing else, in this form:\n"
    '{"output": {"customer_response": "<the reply>", "priority": "HIGH | MEDIUM | NORMAL", '
    '"priority_reasoning": "<one sentence>"}}')

JUDGE_SYSTEM = (
    "You review replies written by support engineers. Judge the reply below against the "
    "ticket it answers. When in doubt, answer false.")

JUDGE_CRITERIA = (
    "Criteria:\n"
    "- contextual_relevance: the reply names the product and restates the customer's problem.\n"
    "- technical_accuracy: the technical details in the reply are specific and correct.\n"
    "- professional_tone: no contractions, slang, emoji or exclamation marks.\n"
    "- actionable_guidance: the reply gives two or three specific, numbered steps.")

JUDGE_FORMAT = (
    "Answer with one JSON object and nothing else, in this form:\n"
    '{"output": {"contextual_relevance": true, "technical_accuracy": true, '
    '"professional_tone": true, "actionable_guidance": true}}')

TICKET_SYSTEM = (
    "You write realistic support tickets for testing a ticket triage system. "
    "Invent a customer and describe one problem with the given product.")

TICKET_FORMAT = (
    "Write a subject line and a description of 100 to 200 words whose tone matches the target "
    "sentiment. Answer with one JSON object and nothing else, in this form:\n"
    '{"output": {"subject": "...", "description": "...", "customer_contact_information": '
    '{"first_name": "...", "last_name": "...", "full_name": "...", "email": "...", '
    '"company": "..."}, "product_issue_information": {"product": "...", "issue_type": "..."}}}')


# Prompt layouts: literal text and (field, default for a missing value) slots, in order.
RESPONSE_PROMPT_PARTS = [
    REPLY_SYSTEM + "\n\nTicket:\n- Ticket reference: ", ("ticket_id", ""),
    "\n- Customer name: ", ("customer_name", ""),
    "\n- Company: ", ("company", ""),
    "\n- Product: ", ("product", ""),
    "\n- Issue type: ", ("issue_type", ""),
    "\n- Detected sentiment: ", ("sentiment", "NEUTRAL"),
    "\n- Subject: ", ("subject", ""),
    "\n- Description:\n", ("description", ""),
    "\n\n" + REPLY_GUIDELINES + "\n\n" + REPLY_FORMAT,
]

EVALUATION_PROMPT_PARTS = [
    JUDGE_SYSTEM + "\n\nTicket subject: ", ("subject", ""),
    "\nTicket description:\n", ("description", ""),
    "\n\nReply to judge:\n", ("response_text", ""),
    "\n\n" + JUDGE_CRITERIA + "\n\n" + JUDGE_FORMAT,
]

GENERATION_PROMPT_PARTS = [
    TICKET_SYSTEM + "\n\nTarget sentiment: ", ("target", ""),
    "\nProduct: ", ("product", ""),
    "\nIssue type: ", ("issue_type", ""),
    "\n\n" + TICKET_FORMAT,
]


def build_prompt(parts, columns: dict[str, Column]) -> Column:
    """One ``concat`` of the literal parts and the given columns (missing values replaced)."""
    out = []
    for part in parts:
        if isinstance(part, str):
            out.append(F.lit(part))
        else:
            name, default = part
            out.append(F.coalesce(columns[name].cast("string"), F.lit(default)))
    return F.concat(*out)


def prompt_sql(parts) -> str:
    """The same layout as a SQL expression over columns named like the slots."""
    out = []
    for part in parts:
        if isinstance(part, str):
            out.append("'" + part.replace("'", "''") + "'")
        else:
            name, default = part
            out.append(f"coalesce(CAST({name} AS VARCHAR), '{default}')")
    return " || ".join(out)


def response_prompt(subject: Column, description: Column, customer_name: Column, company: Column,
                    sentiment: Column, product: Column, issue_type: Column,
                    ticket_id: Column) -> Column:
    """Reply-model prompt from the eight ticket inputs (defaults: empty text, NEUTRAL)."""
    return build_prompt(RESPONSE_PROMPT_PARTS, {
        "subject": subject, "description": description, "customer_name": customer_name,
        "company": company, "sentiment": sentiment, "product": product, "issue_type": issue_type,
        "ticket_id": ticket_id})


def evaluation_prompt(subject: Column, description: Column, reply: Column) -> Column:
    """Judge prompt from the ticket's subject and description and the reply."""
    return build_prompt(EVALUATION_PROMPT_PARTS,
                        {"subject": subject, "description": description, "response_text": reply})


def generation_prompt(target: Column, product: Column, issue_type: Column) -> Column:
    """Ticket-writing prompt from a target sentiment, product and issue type."""
    return build_prompt(GENERATION_PROMPT_PARTS,
                        {"target": target, "product": product, "issue_type": issue_type})
