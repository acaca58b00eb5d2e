"""Subscriber analytics from charging records: spend, behaviour, contacts and risk."""
