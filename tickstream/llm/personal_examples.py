"""A small table of sentences labelled by hand with the personal data in them, in forms that fixed patterns miss.

``<kind text>`` marks a piece of personal data.  All names and numbers are made
up, from the ranges that are set aside for examples.
"""

EXAMPLES = """
write to <email ann at example dot com> for details
You can reach me at <email j.doe (at) example (dot) org>, any time.
my address is <email sam.lee [at] example [dot] net>
contact: <email info AT example DOT com>
send the form to <email mary at mail dot example dot org> before noon
Questions? <email help(at)example.com>
mail <email tom_b @ example.net> if it breaks
<email kim at example dot edu> wrote the second part
please email <email press [at] example.com> or come by
Schreiben Sie an <email otto (at) example (punkt) de>, danke
mail an <email eva at example punkt de> reicht
<email office[at]example[dot]com> answers within a day
old address: <email ben @ example . com>
He used <email r2d2 at example dot io> for the list
or try <email nora dot smith at example dot com> instead
meet me at noon near the old mill
we were at home when the dot on the map moved
She looked at the dot and then at him.
They arrived at example street at 9 and left at 10
a dot com company was sold at a loss
look at chapter 4 for details
the shop at the corner sells 12 kinds of bread
follow @example for news and write at length
at last the com port was free
call <phone 555-0142> after six
Tel. <phone (555) 010-9988>, ask for the desk
phone: <phone 555.010.7766>
ring me on <phone 020 7946 0123> tonight
Call <phone 555 010 4433> or leave a note
mobile <phone 07700 900123> works best
fax <phone 030/5550142> is out of order
Telefon <phone 0049 30 5550142> ab neun Uhr
dial <phone 1-555-010-2211> for the office
tel <phone 01632 960 456>
her number is <phone 555 0199> I think
text <phone (555) 010 3322> when you land
Rufen Sie <phone 030 5550 178> an
appelez le <phone 01 99 00 12 34> avant midi
llame al <phone 555 010 654> por la tarde
reach the desk on <phone 020-7946-0456>
cell: <phone 5550101234>
<phone (020) 7946 0999> is the number of the hall
phone <phone +1 555 010 8877> or write
the card was <card 4111.1111.1111.1111> and it expired
card number <card 5555/5555/5555/4444>, paid in May
visa <card 4012_8888_8888_1881> declined
charge it to <card 4111 - 1111 - 1111 - 1111> please
Karte <card 5105.1051.0510.5100> gesperrt
credit card: <card 6011  1111  1111  1117>
my card is <card 3782.822463.10005> from March
pay with <card 5555 / 5555 / 5555 / 4444> today
debit card <card 4012 . 8888 . 8888 . 1881>
card <card 4111 1111 1111 1111> was used twice
the server <ip 192.0.2[.]17> sent it
host <ip 2001:db8::17> did not answer
ping <ip 198.51.100(.)4> first
traffic from <ip 2001:db8:0:1:2:3:4:5> was blocked
logged in from <ip 203 . 0 . 113 . 9> at night
gateway <ip fe80::1:2ff:fe03:4> is up
ip <ip 203[.]0[.]113[.]77> was banned
connect to <ip 2001:db8:aa::1> on port 22
address <ip 192 . 0 . 2 . 44> belongs to the printer
client <ip 192.0.2.15> asked again
in 2019 there were 12,500 people and 30 shops
the price rose from 1,200 to 1,450 dollars
order 4477120 was sent on 12.03.2021
on 2021-03-12 at 10:45:30 the test ended
version 2.10.4 fixes 17 bugs
see section 3.2.1 and page 118
invoice 2020/0457 is still open
the score was 3 - 2 after 90 minutes
ISBN 978-3-16-148410-0 is out of print
from 1914 to 1918 and again from 1939 to 1945
it took 10 000 steps and 3 hours
parcel 00340434161094 is late
the ratio is 16:9 or 4:3
years 1998 1999 2000 2001 are missing
add 250 g flour, 3 eggs and 100 ml milk
room 204, floor 2, building 7
item 5731080387325255 is in stock
the id 4316522678525456 is unknown
population 3 645 000 in 2020
flight 447 leaves at 18:25 from gate 12
1 2 3 4 5 6 7 8 9 10
def f(x): return x * 1024 + 17
std::vector and std::map are slow here
he ran 100 m in 10.4 s and 200 m in 21.3 s
das kostet 1.299,00 Euro statt 1.499,00 Euro
am 3. Mai 2020 um 14:30 Uhr
le 14 juillet 1789 et le 4 août 1789
x = [0.25, 0.50, 0.75, 1.00]
chapter 12 / 24 was the longest
the number of users grew by 45 percent
a card game for 2 to 4 players
call it a day, it is 5 already
the server room is on floor 3
phone prices fell by 200 dollars in 2020
la fin de la route est at de l'eau, com de la mer
in at the on of and at the is of to. And at that
el mapa de la ciudad de noche, de lado a lado
some** words$$ at## the.&& end%% of** a.## line,$$ at%% last.**
"so," he said; 'not at all!' -- (and left...) *at once*
<p> at <b> the </b> end. </p>
The quick brown fox jumps over the lazy dog.
Nothing in this sentence is about a person at all
La casa es grande y el jardín también.
Das Haus ist groß, und der Garten auch.
"""
