"""Reports on the backlog, outreach priorities and referral-to-visit conversion."""
