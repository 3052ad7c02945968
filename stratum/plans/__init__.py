"""The market jobs: raw to cleaned to star, measures, reports, audits and analytics.

Each job has a pure ``DataFrame -> DataFrame`` core and an entry that takes a session and the
folder holding the landed tables (``raw_quotes``, ``prior_prices``, ``market_payloads``).
"""
