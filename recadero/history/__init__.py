"""Slowly changing dimensions: updated in place (type 1) or versioned by validity period (type 2).

Edits come from the operational change log. They may arrive late, duplicated or out of order; the
result depends only on their effective time and capture order.
"""
