"""Multi-step jobs over the request log: decoding, audits, replay and reports."""
