"""Reports, estimates and models built on the bills, the order log and the audit trail."""
