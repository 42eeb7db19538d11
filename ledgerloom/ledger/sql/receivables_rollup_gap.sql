SELECT company, gl_account, month_start,
       count(*) FILTER (closing_debit > 0) AS debtor_count, count(*) FILTER (closing_debit = 0) AS omitted_count,
       coalesce(sum(closing_debit) FILTER (closing_debit > 0), 0) AS reported_closing,
       coalesce(sum(debit) FILTER (closing_debit = 0), 0) AS omitted_debit,
       coalesce(sum(credit) FILTER (closing_debit = 0), 0) AS omitted_credit,
       coalesce(sum(closing_credit) FILTER (closing_debit = 0), 0) AS omitted_closing,
       sum(closing_debit - closing_credit) AS true_net
FROM ${receivable_balances_rebuild}
GROUP BY ALL
