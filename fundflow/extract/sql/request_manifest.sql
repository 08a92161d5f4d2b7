-- Uses: page_requests
SELECT *, 'https://filings.example/m/m_activity.php?m=' || fund_code || '&typ=' || side[1] || '&L=' || page
          || '&o=a' AS url
FROM page_requests
