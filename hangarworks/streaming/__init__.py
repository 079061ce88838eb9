"""Structured Streaming jobs that update the warehouse as files arrive.

Rows can arrive years late and must never be dropped, so there are no watermarks. Each micro-batch
is validated as a batch and stored under its stream name and number, so replays after a failure
are idempotent. Each job takes input from a `Inbox`, a warehouse and a `Schedule`,
and returns the running query.
"""
