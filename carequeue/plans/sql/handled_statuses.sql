-- The scheduling statuses of referrals that need no outreach.
SELECT unnest([
    'All Visits Complete', 'All Visits Scheduled', 'Called 1x', 'Called 2x', 'Called 3x', 'Clinical Review Pending',
    'Clinical Review Missing', 'Do Not Schedule', 'External - Info relayed', 'External - Scheduled',
    'Information Needed', 'Not currently credentialed with payor - contracting in process', 'Patient Refusal',
    'Pending Final Scheduling', '1st Txt Msg', '2nd Txt Msg'
]) AS status
