"""Plans for the shop's CSV export, stored in the ``csv_lines`` table."""
