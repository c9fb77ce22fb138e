-- csv_infer_nulls: every export row with markers nulled and the year typed.
{cleaned}
